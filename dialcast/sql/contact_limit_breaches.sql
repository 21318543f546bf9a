-- contact_limit_breaches: calls that follow seven or more to the same customer within seven days.
, numbered AS (
    SELECT call_id, right(replace(customer_phone, ' ', ''), 10) AS customer_number, agent_id, start_time_ist
    FROM calls
    WHERE regexp_full_match(replace(customer_phone, ' ', ''), '(\+91)?[0-9]{10}')
      AND right(replace(customer_phone, ' ', ''), 10) <> '0000000000'
)
SELECT c.call_id, c.customer_number, c.agent_id, c.start_time_ist, COUNT(*) AS calls_before
FROM numbered c
JOIN numbered e ON e.customer_number = c.customer_number
    AND (e.start_time_ist, e.call_id) < (c.start_time_ist, c.call_id)
    AND e.start_time_ist >= c.start_time_ist - INTERVAL 604800 SECOND
GROUP BY ALL HAVING COUNT(*) >= 7
