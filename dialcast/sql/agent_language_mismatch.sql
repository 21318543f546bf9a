-- agent_language_mismatch: reference result over the calls defined in calls_base.sql.
SELECT c.agent_id, COUNT(*) AS total_calls,
       COUNT(*) FILTER (WHERE NOT COALESCE(list_contains(a.languages, c.language), FALSE)) AS mismatched_calls
FROM calls c JOIN agents a ON a.agent_id = c.agent_id GROUP BY c.agent_id
