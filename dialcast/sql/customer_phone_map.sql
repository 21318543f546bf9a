-- customer_phone_map: the number that each phone text stands for, and how many texts share it.
, texts AS (
    SELECT customer_phone, COUNT(*) AS calls, replace(customer_phone, ' ', '') AS t FROM calls GROUP BY customer_phone
),
numbered AS (
    SELECT *, CASE WHEN regexp_full_match(t, '(\+91)?[0-9]{10}') AND right(t, 10) <> '0000000000' THEN right(t, 10) END AS customer_number
    FROM texts
)
SELECT customer_phone, customer_number, calls,
       (SELECT CASE WHEN n.customer_number IS NOT NULL THEN COUNT(*) END
        FROM numbered o WHERE o.customer_number = n.customer_number) AS spellings
FROM numbered n
