-- team_connect_rate: reference result over the calls defined in calls_base.sql.
SELECT a.team, COUNT(*) AS total_calls, COUNT(*) FILTER (WHERE c.call_outcome = 'connected') AS connected,
       CAST((20000 * COUNT(*) FILTER (WHERE c.call_outcome = 'connected') + COUNT(*)) // (2 * COUNT(*)) AS DOUBLE) / 100 AS connect_rate_pct
FROM calls c LEFT JOIN agents a ON a.agent_id = c.agent_id GROUP BY a.team
