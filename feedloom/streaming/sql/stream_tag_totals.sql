WITH latest AS (
    SELECT * FROM (${article_versions})
    WHERE is_valid
    QUALIFY row_number() OVER (PARTITION BY source_item_id ORDER BY processed_at DESC, payload_key DESC) = 1
)
SELECT tag_name, count(*) AS article_count, sum(reactions_count)::BIGINT AS total_reactions,
       sum(comments_count)::BIGINT AS total_comments
FROM (SELECT DISTINCT source_item_id, reactions_count, comments_count, lower(trim(unnest(tags), ' ')) AS tag_name
    FROM latest)
WHERE tag_name != ''
GROUP BY tag_name
