-- agent_occupancy: seconds covered by any call, listed one by one.
, lasting AS (SELECT * FROM calls WHERE call_duration_seconds > 0),
covered AS (
    SELECT agent_id, call_date, count(DISTINCT second) AS busy_seconds
    FROM (SELECT agent_id, call_date, unnest(range(epoch(start_time_ist)::BIGINT, epoch(end_time_ist)::BIGINT)) AS second FROM lasting)
    GROUP BY ALL
),
spans AS (
    SELECT agent_id, call_date, count(*) AS calls, min(start_time_ist) AS first_start, max(end_time_ist) AS last_end
    FROM lasting GROUP BY ALL
)
SELECT s.*, c.busy_seconds,
    floor((20000 * c.busy_seconds + date_diff('second', first_start, last_end))
          // (2 * date_diff('second', first_start, last_end))) / 100 AS occupancy_pct
FROM spans s JOIN covered c USING (agent_id, call_date)
