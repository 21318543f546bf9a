-- volume_rollup_date_language: reference result over the calls defined in calls_base.sql.
SELECT 2 AS level, call_date, language, COUNT(*) AS total_calls,
       COUNT(*) FILTER (WHERE call_outcome = 'connected') AS connected
FROM calls GROUP BY call_date, language
UNION ALL
SELECT 1, call_date, NULL, COUNT(*), COUNT(*) FILTER (WHERE call_outcome = 'connected') FROM calls GROUP BY call_date
UNION ALL
SELECT 0, NULL, NULL, COUNT(*), COUNT(*) FILTER (WHERE call_outcome = 'connected') FROM calls
