-- best_hour_by_language: reference result over the calls defined in calls_base.sql.
, rates AS (
    SELECT language, call_hour, COUNT(*) AS total_calls,
           CAST((20000 * COUNT(*) FILTER (WHERE call_outcome = 'connected') + COUNT(*)) // (2 * COUNT(*)) AS DOUBLE) / 100 AS connect_rate_pct
    FROM calls GROUP BY language, call_hour),
ranked AS (SELECT *, row_number() OVER (PARTITION BY language ORDER BY connect_rate_pct DESC, call_hour DESC) AS rn FROM rates)
SELECT language, call_hour AS best_hour, total_calls, connect_rate_pct FROM ranked WHERE rn = 1
