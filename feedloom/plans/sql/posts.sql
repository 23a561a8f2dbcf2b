-- Stories and articles in one shape, valid or not, with the domain that reports count.
SELECT *, nullif(regexp_replace(split_part(regexp_replace(lower(url), '^https?://', ''), '/', 1), '^www\.', ''), '')
    AS domain
FROM (
    SELECT 'stories' AS source_name, source_item_id, author_username AS author, title, url, posted_at,
           score, comments_count, is_valid
    FROM story_content
    WHERE content_type = 'story'
    UNION ALL
    SELECT 'articles', source_item_id, author_username, title, url, published_at,
           reactions_count, comments_count, is_valid
    FROM article_content
)
