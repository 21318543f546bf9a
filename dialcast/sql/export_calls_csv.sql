-- export_calls_csv: reference result over the calls defined in calls_base.sql.
SELECT call_id, agent_id, customer_phone,
       strftime(start_time_ist, '%Y-%m-%d %H:%M:%S') || '+05:30' AS start_time_ist,
       strftime(end_time_ist, '%Y-%m-%d %H:%M:%S') || '+05:30' AS end_time_ist,
       call_outcome, language, disposition_code, amount_promised, CAST(retry_flag AS INTEGER) AS retry_flag,
       call_duration_seconds, call_hour, CAST(call_date AS VARCHAR) AS call_date,
       CAST(is_weekend AS INTEGER) AS is_weekend, duration_bucket, CAST(is_amount_imputed AS INTEGER) AS is_amount_imputed
FROM calls
