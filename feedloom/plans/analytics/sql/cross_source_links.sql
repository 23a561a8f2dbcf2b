WITH keyed AS (
    SELECT *, rtrim(regexp_replace(split_part(split_part(lower(url), '?', 1), '#', 1), '^(https?://)?(www\.)?', ''),
        '/') AS link_key
    FROM (${posts})
    WHERE is_valid AND link_key != ''
)
SELECT article.source_item_id AS article_id, link_key, count(*) AS story_count, sum(story.score)::BIGINT AS total_score,
       first(story.source_item_id ORDER BY story.posted_at NULLS LAST, story.source_item_id) AS first_story_id,
       (epoch_us(min(story.posted_at)) - epoch_us(min(article.posted_at))) / 36e8 AS hours_to_first_story
FROM keyed AS article JOIN keyed AS story USING (link_key)
WHERE article.source_name = 'articles' AND story.source_name = 'stories'
GROUP BY ALL
