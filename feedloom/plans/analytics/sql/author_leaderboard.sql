SELECT author, count(*) AS total_posts, sum(score)::BIGINT AS total_score_or_reactions,
       sum(comments_count)::BIGINT AS total_comments, total_score_or_reactions + 2 * total_comments AS engagement_score,
       count(*) FILTER (source_name = 'stories') AS story_posts,
       count(*) FILTER (source_name = 'articles') AS article_posts,
       string_agg(DISTINCT source_name, ', ' ORDER BY source_name) AS platforms
FROM (${posts})
WHERE is_valid AND author IS NOT NULL
GROUP BY author
ORDER BY engagement_score DESC, total_posts DESC, author
LIMIT 20
