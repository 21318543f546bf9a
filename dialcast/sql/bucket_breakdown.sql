-- bucket_breakdown: reference result over the calls defined in calls_base.sql.
SELECT duration_bucket, COUNT(*) AS call_count FROM calls GROUP BY duration_bucket
ORDER BY call_count DESC, duration_bucket DESC
