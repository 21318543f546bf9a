-- ingest_calls: reference result over the calls defined in calls_base.sql.
SELECT seq, call_id, reason FROM verdicts
