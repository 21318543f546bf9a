-- Reference definitions of verdicts and curated calls over raw_calls (DuckDB).
-- A record is a duplicate when an earlier record with the same call_id is
-- valid (not missing, not bad): the first such record was accepted.
-- Local time is Asia/Kolkata, a fixed UTC+05:30 offset over the data's span.
WITH flagged AS (
    SELECT r.*,
        (call_id IS NULL OR agent_id IS NULL OR customer_phone IS NULL OR start_time IS NULL
         OR end_time IS NULL OR call_outcome IS NULL OR language IS NULL OR disposition_code IS NULL
         OR retry_flag IS NULL) AS is_missing,
        CASE WHEN regexp_full_match(start_time, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}[Tt][0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}')
              AND substr(start_time, 1, 4) <> '0000'
             THEN try_strptime(upper(start_time), '%Y-%m-%dT%H:%M:%S') END AS start_utc,
        CASE WHEN regexp_full_match(end_time, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}[Tt][0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}')
              AND substr(end_time, 1, 4) <> '0000'
             THEN try_strptime(upper(end_time), '%Y-%m-%dT%H:%M:%S') END AS end_utc
    FROM raw_calls r
),
judged AS (
    SELECT *,
        (start_utc IS NULL OR end_utc IS NULL
         OR call_outcome NOT IN ('connected', 'no_answer', 'dropped', 'callback_requested')
         OR language NOT IN ('Hindi', 'English', 'Marathi')) AS is_bad
    FROM flagged
),
verdicts AS (
    SELECT j.*,
        CASE WHEN j.is_missing THEN 'missing_field'
             WHEN EXISTS (SELECT 1 FROM judged e
                          WHERE e.call_id = j.call_id AND e.seq < j.seq AND NOT e.is_missing AND NOT e.is_bad)
                  THEN 'duplicate'
             WHEN j.is_bad THEN 'bad_type' END AS reason
    FROM judged j
),
parsed_copies AS (
    SELECT *,
        start_utc + INTERVAL 330 MINUTE AS local_start,
        end_utc + INTERVAL 330 MINUTE AS local_end,
        date_diff('second', start_utc, end_utc) AS duration,
        CASE WHEN regexp_full_match(amount_promised, '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*')
             THEN TRY_CAST(regexp_replace(amount_promised, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS amount,
        lower(regexp_replace(retry_flag, '^\s+|\s+$', '', 'g')) AS retry_word
    FROM verdicts
    WHERE NOT is_missing AND NOT is_bad
),
-- Every copy of a call that only the duplicate rule can reject, with its curated values.
copies AS (
    SELECT call_id, agent_id, customer_phone,
        local_start AS start_time_ist,
        local_end AS end_time_ist,
        call_outcome, language, disposition_code,
        COALESCE(amount, 0.0) AS amount_promised,
        CASE WHEN retry_word IN ('true', 't', 'yes', 'y', '1') THEN TRUE
             WHEN retry_word IN ('false', 'f', 'no', 'n', '0') THEN FALSE END AS retry_flag,
        CAST(duration AS BIGINT) AS call_duration_seconds,
        CAST(hour(local_start) AS BIGINT) AS call_hour,
        CAST(local_start AS DATE) AS call_date,
        isodow(local_start) >= 6 AS is_weekend,
        CASE WHEN duration < 60 THEN 'short' WHEN duration <= 300 THEN 'medium' ELSE 'long' END AS duration_bucket,
        amount IS NULL AS is_amount_imputed,
        seq, received_at, source_file, reason
    FROM parsed_copies
),
parsed AS (SELECT * FROM parsed_copies WHERE reason IS NULL),
calls AS (
    SELECT * EXCLUDE (seq, received_at, source_file, reason) FROM copies WHERE reason IS NULL
)
