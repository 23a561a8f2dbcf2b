SELECT source_name, source_item_id, count(*) AS landed_versions, count(*) FILTER (in_bronze) AS bronze_versions,
       arg_max(payload_key, (processed_at, payload_key)) FILTER (in_bronze AND fits_silver) AS silver_payload_key,
       arg_max(batch_id, (processed_at, payload_key)) FILTER (in_bronze AND fits_silver) AS silver_batch_id,
       arg_max(payload_key, (processed_at, payload_key)) FILTER (in_bronze AND fits_gold) AS fact_payload_key,
       arg_max(batch_id, (processed_at, payload_key)) FILTER (in_bronze AND fits_gold) AS fact_batch_id,
       CASE WHEN bronze_versions = 0 THEN 'not_loaded' WHEN silver_payload_key IS NULL THEN 'quarantined'
            WHEN fact_payload_key IS NULL THEN 'silver_only'
            WHEN fact_payload_key != silver_payload_key THEN 'stale_fact'
            ELSE 'current' END AS outcome
FROM (${content_versions})
WHERE payload_key IS NOT NULL
GROUP BY source_name, source_item_id
