-- reject_trend_by_day: reference result over the calls defined in calls_base.sql.
SELECT CAST(received_at + INTERVAL 330 MINUTE AS DATE) AS receipt_date, COUNT(*) AS records,
       COUNT(*) FILTER (WHERE reason IS NOT NULL) AS rejected,
       CAST((20000 * COUNT(*) FILTER (WHERE reason IS NOT NULL) + COUNT(*)) // (2 * COUNT(*)) AS DOUBLE) / 100 AS reject_rate_pct
FROM verdicts GROUP BY 1 ORDER BY 1
