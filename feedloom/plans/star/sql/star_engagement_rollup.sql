WITH facts AS (
    SELECT *, date_key // 100 AS year_month, isodow(strptime(date_key::VARCHAR, '%Y%m%d')) >= 6 AS is_weekend,
           CASE WHEN hour_key < 5 OR hour_key > 20 THEN 'night' WHEN hour_key < 12 THEN 'morning'
                WHEN hour_key < 17 THEN 'afternoon' ELSE 'evening' END AS time_of_day
    FROM (${star_schema_backfill})
)
SELECT (4 - bit_count(grouping(source_name, year_month, is_weekend, time_of_day)))::INT AS level,
       source_name, year_month, is_weekend, time_of_day, count(*) AS post_count,
       sum(score::BIGINT + reactions_count + 2 * comments_count::BIGINT)::BIGINT AS total_engagement,
       count(DISTINCT (source_name, author)) AS author_count
FROM facts
GROUP BY ROLLUP (source_name, year_month, is_weekend, time_of_day)
HAVING count(*) > 0
