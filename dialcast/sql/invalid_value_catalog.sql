-- invalid_value_catalog: reference result over the calls defined in calls_base.sql.
SELECT 'call_outcome' AS field_name, call_outcome AS value, COUNT(*) AS record_count FROM raw_calls
WHERE call_outcome IS NOT NULL AND call_outcome NOT IN ('connected', 'no_answer', 'dropped', 'callback_requested') GROUP BY call_outcome
UNION ALL
SELECT 'language', language, COUNT(*) FROM raw_calls
WHERE language IS NOT NULL AND language NOT IN ('Hindi', 'English', 'Marathi') GROUP BY language
