-- apply_call_corrections: the last valid copy of each call, and loaded calls without one.
, latest AS (
    SELECT * EXCLUDE (seq, received_at, source_file, reason) FROM copies
    QUALIFY row_number() OVER (PARTITION BY call_id ORDER BY seq DESC) = 1
)
SELECT * FROM latest
UNION ALL
SELECT * FROM loaded_calls WHERE call_id NOT IN (SELECT call_id FROM latest)
