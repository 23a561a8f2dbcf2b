WITH ${cycle_states},
last_batches AS (
    SELECT loaded_at AS as_of, source_name, arg_max(status, (landed_at, batch_id)) AS last_status
    FROM batches JOIN (${load_restart_audit}) USING (source_name, batch_id)
    GROUP BY ALL
),
results AS (
    SELECT as_of, source_name,
           CASE WHEN last_status IS NULL THEN 'missing' WHEN last_status = 'success' THEN 'success' ELSE 'failed' END
               AS status,
           unnest([1, 2, 3]) AS number,
           unnest(['freshness_check', 'row_count_anomaly_check', 'null_rate_check']) AS check_name,
           unnest([coalesce(is_stale, true), coalesce(is_thin, true), coalesce(has_nulls, false)]) AS has_failed
    FROM cycles LEFT JOIN last_batches USING (as_of, source_name) LEFT JOIN checks USING (as_of, source_name)
),
statuses AS (
    SELECT as_of, min(status) FILTER (source_name = 'stories') AS story_status,
           min(status) FILTER (source_name = 'articles') AS article_status,
           coalesce(
               string_agg(source_name || ' ' || check_name, ', ' ORDER BY source_name DESC, number)
                   FILTER (status = 'success' AND has_failed),
               ''
           ) AS failed_checks,
           if(bool_and(status = 'success' AND NOT has_failed), 'success', 'failed') AS quality_status,
           CASE WHEN bool_and(status != 'success') THEN 'CRITICAL' WHEN quality_status = 'failed' THEN 'WARNING' END
               AS severity
    FROM results
    GROUP BY as_of
),
reported AS (
    SELECT as_of, source_name, source_item_id, title, score + reactions_count AS score, comments_count,
           author_username AS author,
           nullif(regexp_replace(split_part(regexp_replace(lower(url), '^https?://', ''), '/', 1), '^www\.', ''), '')
               AS domain
    FROM silver WHERE is_post AND posted_at >= as_of - INTERVAL 24 HOURS
),
sheets AS (
    SELECT as_of, 'top_' || source_name AS sheet, title AS label, score AS value,
           row_number() OVER (
               PARTITION BY as_of, source_name ORDER BY score DESC, comments_count DESC, source_item_id
           ) AS position
    FROM reported QUALIFY source_name = 'stories' OR position <= 20
    UNION ALL
    SELECT as_of, 'trending_domains', domain, count(*),
           row_number() OVER (PARTITION BY as_of ORDER BY count(*) DESC, sum(score) DESC, domain) AS position
    FROM reported WHERE source_name = 'stories' AND domain IS NOT NULL GROUP BY as_of, domain QUALIFY position <= 20
    UNION ALL
    SELECT as_of, 'summary', unnest(['story_count', 'avg_score', 'avg_comments', 'unique_authors', 'unique_domains']),
           unnest([story_count, avg_score, avg_comments, unique_authors, unique_domains]), unnest(range(1, 6))
    FROM (
        SELECT as_of, ${summary_figures}
        FROM cycles LEFT JOIN reported USING (as_of, source_name) WHERE source_name = 'stories' GROUP BY as_of
    )
)
SELECT timezone('Asia/Yangon', as_of)::DATE AS report_date, sheet, position, coalesce(label, '') AS label,
       value::DECIMAL(18, 2) AS value, statuses.* EXCLUDE (as_of)
FROM sheets JOIN statuses USING (as_of)
