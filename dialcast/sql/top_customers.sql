-- top_customers: reference result over the calls defined in calls_base.sql.
SELECT customer_phone, COUNT(*) AS calls, COUNT(*) FILTER (WHERE call_outcome = 'connected') AS connected
FROM calls GROUP BY customer_phone ORDER BY calls DESC, customer_phone ASC LIMIT 100
