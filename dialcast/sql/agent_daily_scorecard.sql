-- agent_daily_scorecard: reference result over the calls defined in calls_base.sql.
SELECT agent_id, call_date, COUNT(*) AS total_calls,
       COUNT(*) FILTER (WHERE call_outcome = 'connected') AS connected,
       CAST((20000 * COUNT(*) FILTER (WHERE call_outcome = 'connected') + COUNT(*)) // (2 * COUNT(*)) AS DOUBLE) / 100 AS connect_rate_pct,
       AVG(call_duration_seconds) AS avg_duration_seconds,
       COALESCE(SUM(amount_promised) FILTER (WHERE NOT is_amount_imputed), 0.0) AS promised_total
FROM calls GROUP BY agent_id, call_date
