-- Cleaned articles with their envelope's batch and time.
SELECT * FROM (${normalize_articles})
JOIN (SELECT DISTINCT payload_key, batch_id, ingested_at AS processed_at FROM article_payloads) USING (payload_key)
