-- hourly_outcome_matrix: reference result over the calls defined in calls_base.sql.
, pairs AS (SELECT call_hour, call_outcome, COUNT(*) AS calls FROM calls GROUP BY call_hour, call_outcome)
SELECT p.call_hour, p.call_outcome, p.calls,
       CAST((20000 * p.calls + (SELECT COUNT(*) FROM calls c WHERE c.call_hour = p.call_hour)) // (2 * (SELECT COUNT(*) FROM calls c WHERE c.call_hour = p.call_hour)) AS DOUBLE) / 100 AS pct_of_hour
FROM pairs p
