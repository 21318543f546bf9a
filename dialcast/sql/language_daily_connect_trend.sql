-- language_daily_connect_trend: reference result over the calls defined in calls_base.sql.
SELECT call_date, language, COUNT(*) AS total_calls,
       COUNT(*) FILTER (WHERE call_outcome = 'connected') AS connected,
       CAST((20000 * COUNT(*) FILTER (WHERE call_outcome = 'connected') + COUNT(*)) // (2 * COUNT(*)) AS DOUBLE) / 100 AS connect_rate_pct
FROM calls GROUP BY call_date, language ORDER BY call_date, language
