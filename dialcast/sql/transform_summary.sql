-- transform_summary: reference result over the calls defined in calls_base.sql.
SELECT COUNT(*) AS rows_after_dedup, COUNT(*) FILTER (WHERE is_amount_imputed) AS amounts_imputed FROM calls
