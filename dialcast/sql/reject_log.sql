-- reject_log: reference result over the calls defined in calls_base.sql.
SELECT seq, COALESCE(call_id, 'UNKNOWN') AS call_id, reason FROM verdicts WHERE reason IS NOT NULL
