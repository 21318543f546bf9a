-- late_arrival_report: reference result over the calls defined in calls_base.sql.
SELECT CAST(local_start AS DATE) AS call_date, COUNT(*) AS total_calls,
       COUNT(*) FILTER (WHERE date_diff('second', end_utc, received_at) > 86400) AS late_calls,
       MAX(date_diff('second', end_utc, received_at)) AS max_delay_seconds
FROM parsed GROUP BY 1 ORDER BY 1
