-- over the results of load_all_feeds
, numbered AS (
    SELECT *, right(replace(customer_phone, ' ', ''), 10) AS customer_number
    FROM load_all_feeds
    WHERE regexp_full_match(replace(customer_phone, ' ', ''), '(\+91)?[0-9]{10}')
      AND right(replace(customer_phone, ' ', ''), 10) <> '0000000000'
      AND end_time_ist > start_time_ist
)
SELECT a.call_id AS first_call_id, b.call_id AS second_call_id, a.customer_number,
       date_diff('second', b.start_time_ist, least(a.end_time_ist, b.end_time_ist)) AS overlap_seconds,
       a.agent_id = b.agent_id AS same_agent
FROM numbered a
JOIN numbered b ON a.customer_number = b.customer_number
    AND (a.start_time_ist, a.call_id) < (b.start_time_ist, b.call_id)
    AND b.start_time_ist < a.end_time_ist
