-- call_revision_history: runs of equal values among the valid copies of each call, in arrival order.
, compared AS (
    SELECT *, (agent_id, customer_phone, start_time_ist, end_time_ist, call_outcome, language, disposition_code,
               amount_promised, retry_flag, is_amount_imputed) AS v
    FROM copies
),
opened AS (
    SELECT *, lag(v) OVER (PARTITION BY call_id ORDER BY seq) IS DISTINCT FROM v AS opens FROM compared
)
SELECT call_id, row_number() OVER w AS version_no, seq AS first_seq, received_at AS valid_from,
    lead(received_at) OVER w AS valid_to, lead(seq) OVER w IS NULL AS is_current,
    call_outcome, amount_promised, is_amount_imputed
FROM opened WHERE opens
WINDOW w AS (PARTITION BY call_id ORDER BY seq)
