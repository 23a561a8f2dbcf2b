SELECT source_name, coalesce(max(posts) FILTER (days_ago = 0), 0) AS today_count,
       coalesce(avg(posts) FILTER (days_ago BETWEEN 1 AND 7), 0) AS seven_day_average,
       seven_day_average / 2 AS minimum_expected, today_count > 0 AND today_count >= minimum_expected AS passed
FROM (SELECT source_name, (${as_of})::DATE - posted_at::DATE AS days_ago, count(*) AS posts
    FROM (${checked_posts}) GROUP BY ALL)
GROUP BY source_name
