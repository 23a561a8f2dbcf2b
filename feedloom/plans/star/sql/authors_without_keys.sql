-- The author dimension apart from its surrogate keys.
SELECT source_name, username, first(seen_at ORDER BY processed_at, seen_at) AS first_seen_at,
       NULL::TIMESTAMPTZ AS valid_to, true AS is_current
FROM (
    SELECT 'stories' AS source_name, coalesce(author_username, 'unknown') AS username, processed_at, posted_at
        AS seen_at
    FROM story_content
    WHERE is_valid AND content_type = 'story' AND title IS NOT NULL AND posted_at IS NOT NULL
    UNION ALL
    SELECT 'articles', author_username, processed_at, processed_at
    FROM article_content
    WHERE is_valid AND author_username IS NOT NULL
)
GROUP BY source_name, username
