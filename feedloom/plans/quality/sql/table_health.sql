WITH watched(table_name, time, missing) AS (
    SELECT 'story_payloads', ingested_at, [endpoint IS NULL, payload IS NULL] FROM story_payloads
    UNION ALL SELECT 'article_payloads', ingested_at, [endpoint IS NULL, payload IS NULL] FROM article_payloads
    UNION ALL SELECT 'story_content', processed_at, [author_username IS NULL, posted_at IS NULL] FROM story_content
    UNION ALL SELECT 'article_content', processed_at, [author_username IS NULL, published_at IS NULL]
        FROM article_content
    UNION ALL SELECT 'user_profiles', processed_at, [karma IS NULL, account_created_at IS NULL] FROM user_profiles
    UNION ALL SELECT 'metric_readings', observed_at, [score IS NULL, comments_count IS NULL] FROM metric_readings
    UNION ALL SELECT 'scheduler_runs', run_after, [state IS NULL, run_after IS NULL] FROM scheduler_runs
),
required(table_name, one, other) AS (
    VALUES ('story_payloads', 'endpoint', 'payload'), ('article_payloads', 'endpoint', 'payload'),
           ('story_content', 'author_username', 'posted_at'), ('article_content', 'author_username', 'published_at'),
           ('user_profiles', 'karma', 'account_created_at'), ('metric_readings', 'score', 'comments_count'),
           ('scheduler_runs', 'state', 'run_after')
)
SELECT table_name, count(missing) AS row_count, max(time) AS latest_at, count(*) FILTER (days_ago = 0) AS today_count,
       count(*) FILTER (days_ago BETWEEN 1 AND 7)
           / greatest(count(DISTINCT days_ago) FILTER (days_ago BETWEEN 1 AND 7), 1) AS seven_day_average,
       count(*) FILTER (missing[1] OR missing[2]) AS null_rows,
       printf('{"%s":%d,"%s":%d}', one, count(*) FILTER (missing[1]), other, count(*) FILTER (missing[2]))
           AS null_counts
FROM required LEFT JOIN (SELECT *, (${as_of})::DATE - time::DATE AS days_ago FROM watched) USING (table_name)
GROUP BY table_name, one, other
