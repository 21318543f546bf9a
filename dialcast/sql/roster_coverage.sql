-- roster_coverage: reference result over the calls defined in calls_base.sql.
SELECT agent_id, COUNT(*) AS calls, MIN(call_date) AS first_call_date
FROM calls c WHERE NOT EXISTS (SELECT 1 FROM agents a WHERE a.agent_id = c.agent_id)
GROUP BY agent_id ORDER BY calls DESC, agent_id ASC
