SELECT dayofweek(posted_at)::INT AS day_of_week_number, strftime(posted_at, '%a') AS day_of_week_name,
       hour(posted_at)::INT AS hour_utc, count(*) AS post_count,
       sum(score + 2 * comments_count::BIGINT)::BIGINT AS total_engagement,
       (round(100 * total_engagement / post_count) / 100)::DECIMAL(18, 2) AS avg_engagement,
       count(*) FILTER (source_name = 'stories') AS story_posts,
       count(*) FILTER (source_name = 'articles') AS article_posts
FROM (${posts})
WHERE is_valid AND posted_at >= ${as_of} - INTERVAL 30 DAYS
GROUP BY 1, 2, 3
