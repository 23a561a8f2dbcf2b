SELECT week_start, keyword, count(*) FILTER (source_name = 'stories') AS story_mentions,
       count(*) FILTER (source_name = 'articles') AS article_mentions, count(*) AS combined_mentions
FROM (${keyword_mentions})
WHERE posted_at >= ${as_of} - INTERVAL 30 DAYS
GROUP BY week_start, keyword
HAVING count(DISTINCT source_name) = 2
ORDER BY week_start DESC, combined_mentions DESC, keyword
LIMIT 100
