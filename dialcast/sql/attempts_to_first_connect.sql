-- attempts_to_first_connect: every call numbered within its phone.
, numbered AS (
    SELECT customer_phone, call_outcome = 'connected' AS is_connect,
        row_number() OVER w AS attempt_no,
        COALESCE(bool_or(call_outcome = 'connected') OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), FALSE) AS after_connect
    FROM calls
    WINDOW w AS (PARTITION BY customer_phone ORDER BY start_time_ist, call_id)
)
SELECT attempt_no, count(*) AS customers_tried, count(*) FILTER (is_connect) AS customers_reached,
    (20000 * count(*) FILTER (is_connect) + count(*)) // (2 * count(*)) / 100 AS reach_rate_pct
FROM numbered WHERE NOT after_connect
GROUP BY attempt_no
