-- agent_rank_by_language: reference result over the calls defined in calls_base.sql.
, rates AS (
    SELECT language, agent_id, COUNT(*) AS total_calls, COUNT(*) FILTER (WHERE call_outcome = 'connected') AS connected,
           CAST((20000 * COUNT(*) FILTER (WHERE call_outcome = 'connected') + COUNT(*)) // (2 * COUNT(*)) AS DOUBLE) / 100 AS connect_rate_pct
    FROM calls GROUP BY language, agent_id)
SELECT r.*, CAST(1 + (SELECT COUNT(*) FROM rates o WHERE o.language = r.language AND o.connect_rate_pct > r.connect_rate_pct) AS INTEGER) AS rate_rank
FROM rates r
