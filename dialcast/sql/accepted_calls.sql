-- accepted_calls: reference result over the calls defined in calls_base.sql.
SELECT seq, call_id, agent_id, customer_phone, start_time, end_time, call_outcome, language,
       disposition_code, amount_promised, retry_flag
FROM verdicts WHERE reason IS NULL
