-- run_reports: reference result over the calls defined in calls_base.sql.
SELECT 'connect_rate_by_language' AS report_name, (SELECT COUNT(DISTINCT language) FROM calls) AS row_count
UNION ALL SELECT 'callback_rate_by_hour', LEAST(5, (SELECT COUNT(DISTINCT call_hour) FROM calls))
UNION ALL SELECT 'duration_analysis', (SELECT COUNT(DISTINCT duration_bucket) FROM calls)
UNION ALL SELECT 'top_agents', LEAST(3, (SELECT COUNT(DISTINCT agent_id) FROM calls))
UNION ALL SELECT 'call_volume_by_date', (SELECT COUNT(DISTINCT call_date) FROM calls)
