-- connect_rate_by_language: reference result over the calls defined in calls_base.sql.
SELECT language, COUNT(*) AS total_calls,
       COUNT(*) FILTER (WHERE call_outcome = 'connected') AS connected_calls,
       CAST((20000 * COUNT(*) FILTER (WHERE call_outcome = 'connected') + COUNT(*)) // (2 * COUNT(*)) AS DOUBLE) / 100 AS connect_rate_pct
FROM calls GROUP BY language ORDER BY connect_rate_pct DESC, language DESC
