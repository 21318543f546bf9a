-- reject_breakdown: reference result over the calls defined in calls_base.sql.
SELECT reason, COUNT(*) AS rejected_count FROM verdicts WHERE reason IS NOT NULL
GROUP BY reason ORDER BY rejected_count DESC, reason DESC
