WITH uses AS (
    SELECT unnest(tags) AS tag, reactions_count AS reactions,
           date_diff('day', date_trunc('week', published_at), date_trunc('week', ${as_of})) AS days_ago
    FROM article_content
    WHERE is_valid AND published_at >= ${as_of} - INTERVAL 30 DAYS
)
SELECT lower(trim(tag, ' ')) AS tag_name, sum(reactions)::BIGINT AS total_reactions_30d,
       sum(if(days_ago = 0, reactions, 0))::BIGINT AS current_week_reactions,
       sum(if(days_ago = 7, reactions, 0))::BIGINT AS previous_week_reactions,
       sum(if(days_ago = 14, reactions, 0))::BIGINT AS two_weeks_ago_reactions,
       sum(if(days_ago = 21, reactions, 0))::BIGINT AS three_weeks_ago_reactions,
       sum(if(days_ago = 28, reactions, 0))::BIGINT AS four_weeks_ago_reactions
FROM uses
WHERE tag IS NOT NULL
GROUP BY tag_name
ORDER BY total_reactions_30d DESC, tag_name
LIMIT 10
