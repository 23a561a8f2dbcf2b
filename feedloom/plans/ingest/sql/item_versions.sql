-- Cleaned items with their envelope's batch and time.
SELECT * FROM (${normalize_story_items})
JOIN (SELECT DISTINCT payload_key, batch_id, ingested_at AS processed_at FROM story_payloads) USING (payload_key)
