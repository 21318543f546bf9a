-- daily_volume_moving_average: reference result over the calls defined in calls_base.sql.
, daily AS (SELECT call_date, COUNT(*) AS total_calls FROM calls GROUP BY call_date)
SELECT d.call_date, d.total_calls,
       (SELECT SUM(e.total_calls) FROM daily e WHERE e.call_date BETWEEN d.call_date - 6 AND d.call_date) / 7.0 AS avg_7d
FROM daily d
