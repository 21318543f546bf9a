-- repeat_customer_histogram: reference result over the calls defined in calls_base.sql.
SELECT calls_per_customer, COUNT(*) AS customers
FROM (SELECT customer_phone, COUNT(*) AS calls_per_customer FROM calls GROUP BY customer_phone) GROUP BY calls_per_customer
