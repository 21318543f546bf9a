-- standalone
-- read_call_payloads: reference result stated directly over the stored tables.
WITH lines AS (
    SELECT source_file, line_no, received_at, payload, regexp_replace(payload, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g') AS t
    FROM call_payloads),
checked AS (
    SELECT *, COALESCE(CASE WHEN json_valid(t) THEN json_type(t) END, '') <> 'OBJECT' AS is_corrupt FROM lines),
records AS (
    SELECT source_file, line_no, received_at, is_corrupt,
        CASE WHEN NOT is_corrupt THEN json_extract_string(t, '$.call_id') END AS call_id,
        CASE WHEN NOT is_corrupt THEN json_extract_string(t, '$.agent_id') END AS agent_id,
        CASE WHEN NOT is_corrupt THEN json_extract_string(t, '$.customer_phone') END AS customer_phone,
        CASE WHEN NOT is_corrupt THEN json_extract_string(t, '$.start_time') END AS start_time,
        CASE WHEN NOT is_corrupt THEN json_extract_string(t, '$.end_time') END AS end_time,
        CASE WHEN NOT is_corrupt THEN json_extract_string(t, '$.call_outcome') END AS call_outcome,
        CASE WHEN NOT is_corrupt THEN json_extract_string(t, '$.language') END AS language,
        CASE WHEN NOT is_corrupt THEN json_extract_string(t, '$.disposition_code') END AS disposition_code,
        CASE WHEN NOT is_corrupt THEN json_extract_string(t, '$.amount_promised') END AS amount_promised,
        CASE WHEN NOT is_corrupt THEN json_extract_string(t, '$.retry_flag') END AS retry_flag
    FROM checked)
SELECT source_file, line_no, is_corrupt, call_id, agent_id, customer_phone, start_time, end_time, call_outcome, language, disposition_code, amount_promised, retry_flag FROM records
