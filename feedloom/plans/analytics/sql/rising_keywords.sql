WITH weekly AS (
    SELECT week_start, keyword, count(DISTINCT (source_name, source_item_id)) AS post_count
    FROM (${keyword_mentions})
    WHERE posted_at IS NOT NULL
    GROUP BY ALL
),
gains AS (
    SELECT weekly.*, coalesce(earlier.post_count, 0) AS previous_post_count, weekly.post_count - previous_post_count
        AS gain
    FROM weekly LEFT
        JOIN weekly AS earlier ON earlier.keyword = weekly.keyword AND earlier.week_start + 7 = weekly.week_start
)
SELECT week_start, keyword, row_number() OVER (PARTITION BY week_start
    ORDER BY gain DESC, post_count DESC, keyword)::INT AS rank,
       post_count, previous_post_count, gain
FROM gains
WHERE gain > 0
QUALIFY rank <= 20
