-- promised_amount_by_date: reference result over the calls defined in calls_base.sql.
SELECT call_date, COUNT(*) FILTER (WHERE NOT is_amount_imputed) AS promises,
       COALESCE(SUM(amount_promised) FILTER (WHERE NOT is_amount_imputed), 0.0) AS amount_total,
       AVG(amount_promised) FILTER (WHERE NOT is_amount_imputed) AS amount_avg
FROM calls GROUP BY call_date
