-- validate_against_loaded: reference result over the calls defined in calls_base.sql.
SELECT j.seq, j.call_id,
       CASE WHEN j.is_missing THEN 'missing_field'
            WHEN j.call_id IN (SELECT call_id FROM loaded_calls)
                 OR EXISTS (SELECT 1 FROM judged e WHERE e.call_id = j.call_id AND e.seq < j.seq
                            AND NOT e.is_missing AND NOT e.is_bad) THEN 'duplicate'
            WHEN j.is_bad THEN 'bad_type' END AS reason
FROM judged j
