WITH shared AS (SELECT domain, posted_at::DATE AS post_date, score
    FROM (${stories}) WHERE is_valid AND domain IS NOT NULL),
daily AS (
    SELECT domain, post_date, count(score) AS story_count
    FROM (SELECT domain, (${as_of})::DATE - unnest(range(31))::INT AS post_date
        FROM (SELECT DISTINCT domain FROM shared))
    LEFT JOIN shared USING (domain, post_date)
    GROUP BY ALL
)
SELECT *, lag(story_count) OVER (PARTITION BY domain ORDER BY post_date) AS previous_day_count,
       avg(story_count) OVER (PARTITION BY domain) AS mean_count,
       stddev_samp(story_count) OVER (PARTITION BY domain) AS stddev_count,
       (story_count - mean_count) / nullif(stddev_count, 0) AS z_score
FROM daily
QUALIFY story_count >= 3 AND z_score > 2 + 1e-12
