-- field_profile: reference result over the calls defined in calls_base.sql.
SELECT 'call_id' AS field_name, COUNT(*) FILTER (WHERE call_id IS NULL) AS null_count, COUNT(*) FILTER (WHERE call_id = '') AS empty_count, COUNT(DISTINCT call_id) AS distinct_count, CAST(MAX(length(call_id)) AS BIGINT) AS max_length FROM raw_calls
UNION ALL
SELECT 'agent_id' AS field_name, COUNT(*) FILTER (WHERE agent_id IS NULL) AS null_count, COUNT(*) FILTER (WHERE agent_id = '') AS empty_count, COUNT(DISTINCT agent_id) AS distinct_count, CAST(MAX(length(agent_id)) AS BIGINT) AS max_length FROM raw_calls
UNION ALL
SELECT 'customer_phone' AS field_name, COUNT(*) FILTER (WHERE customer_phone IS NULL) AS null_count, COUNT(*) FILTER (WHERE customer_phone = '') AS empty_count, COUNT(DISTINCT customer_phone) AS distinct_count, CAST(MAX(length(customer_phone)) AS BIGINT) AS max_length FROM raw_calls
UNION ALL
SELECT 'start_time' AS field_name, COUNT(*) FILTER (WHERE start_time IS NULL) AS null_count, COUNT(*) FILTER (WHERE start_time = '') AS empty_count, COUNT(DISTINCT start_time) AS distinct_count, CAST(MAX(length(start_time)) AS BIGINT) AS max_length FROM raw_calls
UNION ALL
SELECT 'end_time' AS field_name, COUNT(*) FILTER (WHERE end_time IS NULL) AS null_count, COUNT(*) FILTER (WHERE end_time = '') AS empty_count, COUNT(DISTINCT end_time) AS distinct_count, CAST(MAX(length(end_time)) AS BIGINT) AS max_length FROM raw_calls
UNION ALL
SELECT 'call_outcome' AS field_name, COUNT(*) FILTER (WHERE call_outcome IS NULL) AS null_count, COUNT(*) FILTER (WHERE call_outcome = '') AS empty_count, COUNT(DISTINCT call_outcome) AS distinct_count, CAST(MAX(length(call_outcome)) AS BIGINT) AS max_length FROM raw_calls
UNION ALL
SELECT 'language' AS field_name, COUNT(*) FILTER (WHERE language IS NULL) AS null_count, COUNT(*) FILTER (WHERE language = '') AS empty_count, COUNT(DISTINCT language) AS distinct_count, CAST(MAX(length(language)) AS BIGINT) AS max_length FROM raw_calls
UNION ALL
SELECT 'disposition_code' AS field_name, COUNT(*) FILTER (WHERE disposition_code IS NULL) AS null_count, COUNT(*) FILTER (WHERE disposition_code = '') AS empty_count, COUNT(DISTINCT disposition_code) AS distinct_count, CAST(MAX(length(disposition_code)) AS BIGINT) AS max_length FROM raw_calls
UNION ALL
SELECT 'amount_promised' AS field_name, COUNT(*) FILTER (WHERE amount_promised IS NULL) AS null_count, COUNT(*) FILTER (WHERE amount_promised = '') AS empty_count, COUNT(DISTINCT amount_promised) AS distinct_count, CAST(MAX(length(amount_promised)) AS BIGINT) AS max_length FROM raw_calls
UNION ALL
SELECT 'retry_flag' AS field_name, COUNT(*) FILTER (WHERE retry_flag IS NULL) AS null_count, COUNT(*) FILTER (WHERE retry_flag = '') AS empty_count, COUNT(DISTINCT retry_flag) AS distinct_count, CAST(MAX(length(retry_flag)) AS BIGINT) AS max_length FROM raw_calls
