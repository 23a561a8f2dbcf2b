-- The envelopes that a load puts into bronze.
SELECT source_name, batch_id, payload_key
FROM (${bronze_insert_ignore}) JOIN (${batch_verdicts}) USING (source_name, batch_id)
WHERE passed
