-- table_audit: reference result over the calls defined in calls_base.sql.
SELECT 'calls' AS table_name, (SELECT COUNT(*) FROM calls) AS row_count
UNION ALL SELECT 'ingestion_log', (SELECT COUNT(*) + 1 FROM ingestion_log)
