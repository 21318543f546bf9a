-- calls_outside_employment: reference result over the calls defined in calls_base.sql.
SELECT c.agent_id,
       COUNT(*) FILTER (WHERE c.call_date < a.hired_on) AS calls_before_hire,
       COUNT(*) FILTER (WHERE a.left_on IS NOT NULL AND c.call_date > a.left_on) AS calls_after_leaving,
       MIN(c.call_date) AS first_call_date,
       MAX(c.call_date) AS last_call_date
FROM calls c JOIN agents a ON a.agent_id = c.agent_id
WHERE c.call_date < a.hired_on OR (a.left_on IS NOT NULL AND c.call_date > a.left_on)
GROUP BY c.agent_id
