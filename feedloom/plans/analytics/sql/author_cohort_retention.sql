WITH placed AS (
    SELECT source_name, author, date_trunc('week', posted_at)::DATE AS week,
           min(week) OVER (PARTITION BY source_name, author) AS cohort_week
    FROM (${posts})
    WHERE is_valid AND author IS NOT NULL AND posted_at IS NOT NULL
)
SELECT source_name, cohort_week, ((week - cohort_week) // 7)::INT AS week_offset,
       count(DISTINCT author) AS active_authors, cohort_size, active_authors / cohort_size AS retention
FROM (SELECT *, count(DISTINCT author) OVER (PARTITION BY source_name, cohort_week) AS cohort_size FROM placed)
GROUP BY source_name, cohort_week, week, cohort_size
