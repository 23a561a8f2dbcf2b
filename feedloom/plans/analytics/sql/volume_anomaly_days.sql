WITH daily AS (
    SELECT posted_at::DATE AS post_date, count(*) AS story_count
    FROM (${posts})
    WHERE is_valid AND posted_at::DATE >= (${as_of})::DATE - 30
    GROUP BY ALL
),
scored AS (
    SELECT *, lag(story_count) OVER (ORDER BY post_date) AS previous_day_story_count,
           story_count - coalesce(previous_day_story_count, 0) AS day_over_day_change,
           (round(avg(100 * story_count) OVER ()) / 100)::DECIMAL(18, 2) AS mean_story_count_30d,
           (round(stddev_samp(100 * story_count) OVER ()) / 100)::DECIMAL(18, 2) AS stddev_story_count_30d
    FROM daily
)
SELECT *, (round(10000 * (story_count - mean_story_count_30d) / nullif(100 * stddev_story_count_30d,
    0)) / 100)::DECIMAL(18, 2)
           AS z_score
FROM scored
WHERE story_count > mean_story_count_30d + 2 * stddev_story_count_30d
