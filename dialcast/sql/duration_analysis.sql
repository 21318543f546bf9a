-- duration_analysis: reference result over the calls defined in calls_base.sql.
SELECT duration_bucket, COUNT(*) AS total_calls,
       CAST((20000 * COUNT(*) + (SELECT COUNT(*) FROM calls)) // (2 * (SELECT COUNT(*) FROM calls)) AS DOUBLE) / 100 AS pct_of_total,
       ROUND(AVG(amount_promised) FILTER (WHERE NOT is_amount_imputed), 2) AS avg_amount_promised
FROM calls GROUP BY duration_bucket ORDER BY total_calls DESC, duration_bucket DESC
