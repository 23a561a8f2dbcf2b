SELECT * EXCLUDE (payload_key, batch_id, processed_at), payload_key, processed_at AS ingested_at
FROM (${item_versions})
WHERE content_type IN ('story', 'comment', 'job')
QUALIFY row_number() OVER (PARTITION BY source_item_id ORDER BY processed_at DESC, payload_key DESC) = 1
