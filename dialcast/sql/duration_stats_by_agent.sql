-- duration_stats_by_agent: reference result over the calls defined in calls_base.sql.
SELECT agent_id, COUNT(*) AS calls, MIN(call_duration_seconds) AS min_seconds,
       MAX(call_duration_seconds) AS max_seconds, AVG(call_duration_seconds) AS mean_seconds,
       CAST(quantile_cont(call_duration_seconds, 0.5) AS DOUBLE) AS median_seconds
FROM calls GROUP BY agent_id
