-- The links between articles and tags apart from the tags' surrogate keys.
SELECT source_item_id, unnest(list_distinct(tags)) AS tag_name
FROM article_content
WHERE is_valid AND author_username IS NOT NULL AND year(published_at) BETWEEN 2020 AND 2035
