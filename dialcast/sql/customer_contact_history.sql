-- customer_contact_history: reference result over the calls defined in calls_base.sql.
SELECT customer_phone, COUNT(*) AS calls,
       COUNT(*) FILTER (WHERE call_outcome = 'connected') AS connected,
       COUNT(*) FILTER (WHERE call_outcome = 'callback_requested') AS callbacks,
       MIN(start_time_ist) AS first_call, MAX(start_time_ist) AS last_call,
       COALESCE(SUM(amount_promised) FILTER (WHERE NOT is_amount_imputed), 0.0) AS promised_total
FROM calls GROUP BY customer_phone
