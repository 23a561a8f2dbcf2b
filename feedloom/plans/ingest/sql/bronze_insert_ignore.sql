SELECT source_name, batch_id, endpoint, coalesce(source_item_id, '') AS item_key, payload_key, payload, ingested_at
FROM (${envelopes})
WHERE endpoint IS NOT NULL AND payload IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY source_name, batch_id, endpoint, item_key ORDER BY payload_key) = 1
