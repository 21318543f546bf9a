-- preview_calls: reference result over the calls defined in calls_base.sql.
SELECT call_id, agent_id, call_outcome, duration_bucket, call_hour FROM calls ORDER BY call_id LIMIT 3
