-- reload_preview: calls that differ between the loaded table and one loaded anew.
SELECT COALESCE(o.call_id, n.call_id) AS call_id,
       CASE WHEN o.call_id IS NULL THEN 'added' WHEN n.call_id IS NULL THEN 'removed' ELSE 'changed' END AS change,
       CASE WHEN o.call_id IS NOT NULL AND n.call_id IS NOT NULL THEN concat_ws(',',
           CASE WHEN o.agent_id IS DISTINCT FROM n.agent_id THEN 'agent_id' END,
           CASE WHEN o.customer_phone IS DISTINCT FROM n.customer_phone THEN 'customer_phone' END,
           CASE WHEN o.start_time_ist IS DISTINCT FROM n.start_time_ist THEN 'start_time_ist' END,
           CASE WHEN o.end_time_ist IS DISTINCT FROM n.end_time_ist THEN 'end_time_ist' END,
           CASE WHEN o.call_outcome IS DISTINCT FROM n.call_outcome THEN 'call_outcome' END,
           CASE WHEN o.language IS DISTINCT FROM n.language THEN 'language' END,
           CASE WHEN o.disposition_code IS DISTINCT FROM n.disposition_code THEN 'disposition_code' END,
           CASE WHEN o.amount_promised IS DISTINCT FROM n.amount_promised THEN 'amount_promised' END,
           CASE WHEN o.retry_flag IS DISTINCT FROM n.retry_flag THEN 'retry_flag' END,
           CASE WHEN o.call_duration_seconds IS DISTINCT FROM n.call_duration_seconds THEN 'call_duration_seconds' END,
           CASE WHEN o.call_hour IS DISTINCT FROM n.call_hour THEN 'call_hour' END,
           CASE WHEN o.call_date IS DISTINCT FROM n.call_date THEN 'call_date' END,
           CASE WHEN o.is_weekend IS DISTINCT FROM n.is_weekend THEN 'is_weekend' END,
           CASE WHEN o.duration_bucket IS DISTINCT FROM n.duration_bucket THEN 'duration_bucket' END,
           CASE WHEN o.is_amount_imputed IS DISTINCT FROM n.is_amount_imputed THEN 'is_amount_imputed' END) END AS changed_columns
FROM loaded_calls o FULL JOIN calls n ON o.call_id = n.call_id
WHERE change <> 'changed' OR changed_columns <> ''
