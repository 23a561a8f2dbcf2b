WITH latest AS (
    SELECT * FROM metric_readings
    WHERE source_name = 'stories'
    QUALIFY row_number() OVER (PARTITION BY source_item_id ORDER BY observed_at DESC, reading_key DESC) = 1
)
SELECT item.source_item_id, content_type, title, coalesce(latest.score, item.score) AS score,
       coalesce(latest.comments_count, item.comments_count) AS comments_count, batch_id,
       coalesce(observed_at, processed_at) AS processed_at
FROM story_content AS item
LEFT JOIN latest ON latest.source_item_id = item.source_item_id AND observed_at > processed_at
