-- The stored rows (without payload_key) and landed versions of both sources, and which layers would take each.
WITH versions AS (
    SELECT 'stories' AS source_name, source_item_id, batch_id, payload_key, processed_at, title, url, posted_at,
           score, 0 AS reactions_count, comments_count, author_username,
           coalesce(author_username, 'unknown') AS author,
           coalesce(nullif(regexp_extract(url, '^([a-zA-Z][a-zA-Z0-9+.-]*:)?//([^/?#]*)', 2), ''), 'stories.example')
               AS domain,
           content_type = 'story' AS is_post,
           payload_key IS NULL OR content_type IN ('story', 'comment', 'job') AS fits_silver,
           coalesce(is_valid AND is_post AND title IS NOT NULL AND year(posted_at) BETWEEN 2020 AND 2035, false)
               AS fits_gold
    FROM (SELECT * FROM story_content UNION ALL BY NAME SELECT * FROM (${item_versions}))
    UNION ALL
    SELECT 'articles', source_item_id, batch_id, payload_key, processed_at, title, url, published_at,
           0, reactions_count, comments_count, author_username, author_username,
           coalesce(nullif(lower(split_part(regexp_replace(url, '^https?://', ''), '/', 1)), ''), 'unknown'),
           true, true,
           coalesce(is_valid AND author_username IS NOT NULL AND year(published_at) BETWEEN 2020 AND 2035, false)
    FROM (SELECT * FROM article_content UNION ALL BY NAME SELECT * FROM (${article_versions}))
)
SELECT versions.*, loaded.payload_key IS NOT NULL AS in_bronze
FROM versions LEFT JOIN (${loaded_envelopes}) AS loaded USING (source_name, payload_key)
