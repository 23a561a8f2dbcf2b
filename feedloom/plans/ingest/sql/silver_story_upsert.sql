SELECT * EXCLUDE (payload_key)
FROM (
    SELECT * FROM story_content
    UNION ALL BY NAME
    SELECT * FROM (${item_versions}) WHERE content_type IN ('story', 'comment', 'job')
)
QUALIFY row_number() OVER (PARTITION BY source_item_id
    ORDER BY payload_key IS NULL, processed_at DESC, payload_key DESC) = 1
