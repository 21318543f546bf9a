-- customer_call_sessions: reference result over the calls defined in calls_base.sql.
, ordered AS (
    SELECT *, lag(start_time_ist) OVER (PARTITION BY customer_phone ORDER BY start_time_ist, call_id) AS prev_start FROM calls),
opened AS (
    SELECT *, SUM(CASE WHEN prev_start IS NULL OR date_diff('second', prev_start, start_time_ist) > 86400 THEN 1 ELSE 0 END)
              OVER (PARTITION BY customer_phone ORDER BY start_time_ist, call_id ROWS UNBOUNDED PRECEDING) AS session_no
    FROM ordered)
SELECT customer_phone, CAST(session_no AS BIGINT) AS session_no, MIN(start_time_ist) AS session_start,
       MAX(start_time_ist) AS session_end, COUNT(*) AS calls, COUNT(*) FILTER (WHERE call_outcome = 'connected') AS connected
FROM opened GROUP BY customer_phone, session_no
