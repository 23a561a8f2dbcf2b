WITH ${cycle_states},
reported AS (
    SELECT * FROM silver WHERE is_post AND posted_at >= as_of - INTERVAL 24 HOURS
    QUALIFY source_name = 'stories'
         OR row_number() OVER (PARTITION BY as_of, source_name ORDER BY reactions_count DESC) <= 20
),
terms AS (
    SELECT as_of, source_name, coalesce(failed, 2) AS failed FROM cycles LEFT JOIN checks USING (as_of, source_name)
    UNION ALL BY NAME
    SELECT loaded_at AS as_of, source_name, passed FROM batches
    UNION ALL BY NAME
    SELECT as_of, source_name, 1 AS silver_row FROM silver
    UNION ALL BY NAME
    SELECT as_of, source_name, score::BIGINT + reactions_count + 2::BIGINT * comments_count AS engagement FROM facts
    UNION ALL BY NAME
    SELECT as_of, source_name, score + reactions_count AS points FROM reported
)
SELECT timezone('Asia/Yangon', as_of)::DATE AS report_date, source_name,
       count(*) FILTER (passed) AS accepted_batches, count(*) FILTER (NOT passed) AS rejected_batches,
       count(silver_row) AS silver_rows, count(engagement) AS fact_rows,
       coalesce(sum(engagement), 0)::BIGINT AS fact_engagement, max(failed) AS failed_checks,
       count(points) AS report_rows, coalesce(sum(points), 0)::BIGINT AS report_points
FROM terms
GROUP BY as_of, source_name
