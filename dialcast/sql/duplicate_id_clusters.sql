-- duplicate_id_clusters: reference result over the calls defined in calls_base.sql.
SELECT call_id, COUNT(*) AS record_count, MIN(seq) AS first_seq,
       MIN(seq) FILTER (WHERE reason IS NULL) AS accepted_seq,
       COUNT(DISTINCT call_outcome) AS distinct_outcomes,
       COUNT(*) FILTER (WHERE reason = 'duplicate') AS rejected_duplicates
FROM verdicts WHERE call_id IS NOT NULL GROUP BY call_id HAVING COUNT(*) >= 2
