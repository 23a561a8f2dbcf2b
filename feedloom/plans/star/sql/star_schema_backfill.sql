SELECT 'stories' AS source_name, source_item_id, coalesce(author_username, 'unknown') AS author,
       coalesce(nullif(regexp_extract(url, '^([a-zA-Z][a-zA-Z0-9+.-]*:)?//([^/?#]*)', 2), ''), 'stories.example')
           AS domain,
       strftime(posted_at, '%Y%m%d')::INT AS date_key, hour(posted_at)::INT AS hour_key,
       score, comments_count, 0 AS reactions_count, NULL::INT AS reading_time
FROM story_content
WHERE is_valid AND content_type = 'story' AND title IS NOT NULL AND year(posted_at) BETWEEN 2020 AND 2035
UNION ALL
SELECT 'articles', source_item_id, author_username,
       coalesce(nullif(lower(split_part(regexp_replace(url, '^https?://', ''), '/', 1)), ''), 'unknown'),
       strftime(published_at, '%Y%m%d')::INT, hour(published_at)::INT, 0, comments_count, reactions_count, reading_time
FROM article_content
WHERE is_valid AND author_username IS NOT NULL AND year(published_at) BETWEEN 2020 AND 2035
