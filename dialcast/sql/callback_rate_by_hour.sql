-- callback_rate_by_hour: reference result over the calls defined in calls_base.sql.
SELECT call_hour, COUNT(*) AS total_calls,
       COUNT(*) FILTER (WHERE call_outcome = 'callback_requested') AS callbacks,
       CAST((20000 * COUNT(*) FILTER (WHERE call_outcome = 'callback_requested') + COUNT(*)) // (2 * COUNT(*)) AS DOUBLE) / 100 AS callback_rate_pct
FROM calls GROUP BY call_hour ORDER BY callback_rate_pct DESC, call_hour DESC LIMIT 5
