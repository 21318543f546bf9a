-- weekend_vs_weekday_outcomes: reference result over the calls defined in calls_base.sql.
, pairs AS (SELECT is_weekend, call_outcome, COUNT(*) AS calls FROM calls GROUP BY is_weekend, call_outcome)
SELECT p.is_weekend, p.call_outcome, p.calls,
       CAST((20000 * p.calls + (SELECT COUNT(*) FROM calls c WHERE c.is_weekend = p.is_weekend)) // (2 * (SELECT COUNT(*) FROM calls c WHERE c.is_weekend = p.is_weekend)) AS DOUBLE) / 100 AS pct_of_group
FROM pairs p
