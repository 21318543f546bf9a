-- peak_concurrent_calls: every start is compared with all calls that are in progress then.
, lasting AS (SELECT * FROM calls WHERE call_duration_seconds > 0),
counted AS (
    SELECT s.call_date, s.start_time_ist,
        (SELECT count(*) FROM lasting a WHERE a.start_time_ist <= s.start_time_ist)
        - (SELECT count(*) FROM lasting b WHERE b.end_time_ist <= s.start_time_ist) AS in_progress
    FROM (SELECT DISTINCT call_date, start_time_ist FROM lasting) s
)
SELECT call_date, in_progress AS peak_calls, start_time_ist AS peak_at
FROM counted
QUALIFY row_number() OVER (PARTITION BY call_date ORDER BY in_progress DESC, start_time_ist) = 1
