-- standalone
-- payload_schema_drift: keys and value types of all lines that hold one JSON object.
WITH objects AS (
    SELECT received_at, payload FROM call_payloads
    WHERE COALESCE(CASE WHEN json_valid(payload) THEN json_type(payload) END, '') = 'OBJECT'
),
declared AS (
    SELECT unnest(['call_id', 'agent_id', 'customer_phone', 'start_time', 'end_time', 'call_outcome', 'language',
                   'disposition_code', 'amount_promised', 'retry_flag']) AS json_key
),
found AS (
    SELECT received_at, k AS json_key, json_type(payload, '$."' || k || '"') AS t
    FROM (SELECT received_at, payload, unnest(json_keys(payload)) AS k FROM objects)
    UNION ALL
    SELECT received_at, json_key, 'absent' FROM objects, declared WHERE NOT list_contains(json_keys(payload), json_key)
)
SELECT json_key,
    CASE t WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null' WHEN 'OBJECT' THEN 'object'
           WHEN 'ARRAY' THEN 'array' WHEN 'absent' THEN 'absent' ELSE 'number' END AS value_type,
    count(*) AS line_count, json_key IN (SELECT json_key FROM declared) AS is_declared,
    min(received_at) AS first_received_at, max(received_at) AS last_received_at
FROM found GROUP BY ALL
