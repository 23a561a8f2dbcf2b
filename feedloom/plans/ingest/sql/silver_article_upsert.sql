SELECT * EXCLUDE (payload_key)
FROM (SELECT * FROM article_content UNION ALL BY NAME SELECT * FROM (${article_versions}))
QUALIFY row_number() OVER (PARTITION BY source_item_id
    ORDER BY payload_key IS NULL, processed_at DESC, payload_key DESC) = 1
