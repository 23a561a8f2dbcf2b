WITH seen AS (
    SELECT check_date, check_date::TIMESTAMPTZ + INTERVAL 17 HOURS AS checked_at, days.source_name,
           check_date - posted_at::DATE AS days_ago, count(posted_at) AS posts, max(posted_at) AS latest,
           count(posted_at) FILTER (title IS NULL OR url IS NULL) AS with_null
    FROM (SELECT DATE '2025-12-01' + range::INT AS check_date, unnest(['stories', 'articles']) AS source_name
        FROM range(46)) AS days
    LEFT JOIN (${posts}) AS posts
        ON posts.source_name = days.source_name AND posted_at <= check_date::TIMESTAMPTZ + INTERVAL 17 HOURS
    GROUP BY ALL
),
measures AS (
    SELECT check_date, source_name, (epoch_us(min(checked_at)) - epoch_us(max(latest))) / 36e8 AS age,
           coalesce(max(posts) FILTER (days_ago = 0), 0) AS today, sum(with_null) AS null_rows,
           coalesce(avg(posts) FILTER (days_ago BETWEEN 1 AND 7), 0) AS baseline
    FROM seen
    GROUP BY ALL
)
SELECT check_date, source_name, unnest(['freshness_check', 'row_count_anomaly_check', 'null_rate_check']) AS check_name,
       unnest([age, today::DOUBLE, null_rows::DOUBLE]) AS observed_value,
       unnest([coalesce(age <= 2, false), today > 0 AND today >= baseline / 2, null_rows = 0]) AS passed
FROM measures
