-- over the results of load_all_feeds, top_customers
, copies AS (
    SELECT call_id, replace(customer_phone, ' ', '') AS t FROM raw_calls
    UNION ALL
    SELECT call_id, replace(customer_phone, ' ', '') FROM loaded_calls
    UNION ALL
    SELECT json_extract_string(o, '$.call_id'), replace(json_extract_string(o, '$.customer_phone'), ' ', '')
    FROM (SELECT CASE WHEN json_valid(payload) THEN payload END AS o FROM call_payloads)
    WHERE json_type(o) = 'OBJECT'
),
requested AS (SELECT replace(customer_phone, ' ', '') AS t FROM top_customers)
SELECT * FROM load_all_feeds
WHERE call_id NOT IN (
    SELECT call_id FROM copies
    WHERE call_id IS NOT NULL AND regexp_full_match(t, '(\+91)?[0-9]{10}') AND right(t, 10) <> '0000000000'
      AND right(t, 10) IN (SELECT right(t, 10) FROM requested WHERE regexp_full_match(t, '(\+91)?[0-9]{10}'))
)
