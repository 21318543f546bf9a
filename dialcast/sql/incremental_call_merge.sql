-- incremental_call_merge: reference result over the calls defined in calls_base.sql.
SELECT * FROM loaded_calls
UNION ALL
SELECT * FROM calls WHERE call_id NOT IN (SELECT call_id FROM loaded_calls)
