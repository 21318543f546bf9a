-- standalone
-- write_raw_json: reference result stated directly over the stored tables.
SELECT seq, source_file, received_at, call_id, agent_id, customer_phone, start_time, end_time, call_outcome, language, disposition_code, amount_promised, retry_flag FROM raw_calls
