WITH uses AS (
    SELECT *, count(*) OVER (PARTITION BY tag) AS with_tag, count(DISTINCT source_item_id) OVER () AS tagged
    FROM (SELECT DISTINCT source_item_id, reactions_count, lower(trim(unnest(tags), ' ')) AS tag
        FROM article_content WHERE is_valid)
    WHERE tag != ''
)
SELECT a.tag AS tag_a, b.tag AS tag_b, count(*) AS article_count, sum(a.reactions_count)::BIGINT AS total_reactions,
       count(*) * min(a.tagged) / min(a.with_tag * b.with_tag) AS lift
FROM uses AS a JOIN uses AS b ON a.source_item_id = b.source_item_id AND a.tag < b.tag
GROUP BY ALL
