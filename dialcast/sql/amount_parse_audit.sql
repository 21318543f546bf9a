-- amount_parse_audit: reference result over the calls defined in calls_base.sql.
SELECT amount_promised AS value, COUNT(*) AS record_count FROM parsed
WHERE amount_promised IS NOT NULL AND amount IS NULL GROUP BY amount_promised
