-- callback_followup: reference result over the calls defined in calls_base.sql.
, nxt AS (
    SELECT c.call_id, c.customer_phone, c.start_time_ist,
        (SELECT n.call_id FROM calls n WHERE n.customer_phone = c.customer_phone AND n.start_time_ist > c.start_time_ist
         ORDER BY n.start_time_ist, n.call_id LIMIT 1) AS next_call_id
    FROM calls c WHERE c.call_outcome = 'callback_requested')
SELECT x.call_id, x.customer_phone, x.next_call_id, n.call_outcome AS next_outcome,
       date_diff('second', x.start_time_ist, n.start_time_ist) / 3600.0 AS hours_to_next,
       EXISTS (SELECT 1 FROM calls w WHERE w.customer_phone = x.customer_phone AND w.call_outcome = 'connected'
               AND w.start_time_ist > x.start_time_ist
               AND w.start_time_ist <= x.start_time_ist + INTERVAL 604800 SECOND) AS connected_within_7d
FROM nxt x LEFT JOIN calls n ON n.call_id = x.next_call_id
