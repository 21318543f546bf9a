-- load_all_feeds: JSON lines follow the raw records in one sequence; calls that were loaded before stay.
WITH objects AS (
    SELECT DISTINCT source_file, line_no, received_at, regexp_replace(payload, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g') AS t
    FROM call_payloads
    WHERE COALESCE(CASE WHEN json_valid(payload) THEN json_type(payload) END, '') = 'OBJECT'
),
raw_calls AS (
    SELECT * FROM main.raw_calls
    UNION ALL BY NAME
    SELECT (SELECT max(seq) FROM main.raw_calls) + row_number() OVER (ORDER BY received_at, source_file, line_no) AS seq,
        source_file, received_at,
        json_extract_string(t, '$.call_id') AS call_id,
        json_extract_string(t, '$.agent_id') AS agent_id,
        json_extract_string(t, '$.customer_phone') AS customer_phone,
        json_extract_string(t, '$.start_time') AS start_time,
        json_extract_string(t, '$.end_time') AS end_time,
        json_extract_string(t, '$.call_outcome') AS call_outcome,
        json_extract_string(t, '$.language') AS language,
        json_extract_string(t, '$.disposition_code') AS disposition_code,
        json_extract_string(t, '$.amount_promised') AS amount_promised,
        json_extract_string(t, '$.retry_flag') AS retry_flag
    FROM objects
)
-- calls of these records
SELECT * FROM loaded_calls
UNION ALL
SELECT * FROM calls WHERE call_id NOT IN (SELECT call_id FROM loaded_calls)
