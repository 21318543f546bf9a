-- dedup_latest: reference result over the calls defined in calls_base.sql.
SELECT call_id, seq FROM (
    SELECT call_id, seq, row_number() OVER (PARTITION BY call_id ORDER BY start_utc DESC, seq ASC) AS rn
    FROM judged WHERE NOT is_missing AND NOT is_bad) WHERE rn = 1
