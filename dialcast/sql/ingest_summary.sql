-- ingest_summary: reference result over the calls defined in calls_base.sql.
SELECT COUNT(*) AS records_read,
       COUNT(*) FILTER (WHERE reason IS NULL) AS records_accepted,
       COUNT(*) FILTER (WHERE reason IS NOT NULL) AS records_rejected
FROM verdicts
