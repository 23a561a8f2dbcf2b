WITH facts AS (${star_schema_backfill}),
links AS (${tag_links_without_keys}),
moments AS (SELECT unnest([${as_of} - INTERVAL 24 HOURS, ${as_of}]) AS as_of),
reported AS (SELECT * FROM moments JOIN (${posts}) ON posted_at >= as_of - INTERVAL 24 HOURS),
figures AS (
    SELECT as_of, 'top_stories' AS sheet, score AS figure FROM reported WHERE source_name = 'stories'
    UNION ALL
    SELECT as_of, 'trending_domains', count(*) FROM reported WHERE source_name = 'stories' AND domain IS NOT NULL
    GROUP BY as_of, domain QUALIFY row_number() OVER (PARTITION BY as_of ORDER BY count(*) DESC) <= 20
    UNION ALL
    SELECT as_of, 'top_articles', score FROM reported WHERE source_name = 'articles'
    QUALIFY row_number() OVER (PARTITION BY as_of ORDER BY score DESC) <= 20
    UNION ALL
    SELECT as_of, 'summary_metrics', count(*) FILTER (source_name = 'stories')
    FROM moments LEFT JOIN reported USING (as_of) GROUP BY as_of
)
SELECT 'fact_story' AS table_name, NULL::DATE AS report_date, count(*) AS row_count,
       coalesce(sum(score::BIGINT + reactions_count), 0)::BIGINT AS total
FROM facts
UNION ALL
SELECT unnest(['dim_source', 'dim_date', 'dim_time', 'dim_author', 'dim_domain']), NULL,
       unnest([
           count(DISTINCT source_name), count(DISTINCT date_key), count(DISTINCT hour_key),
           count(DISTINCT (source_name, author)), count(DISTINCT domain)
       ]),
       NULL
FROM facts
UNION ALL
SELECT unnest(['bridge_story_tag', 'dim_tag']), NULL, unnest([count(*), count(DISTINCT tag_name)]), NULL FROM links
UNION ALL
SELECT 'daily_report_' || sheet, timezone('Asia/Yangon', as_of)::DATE, count(figure), coalesce(sum(figure), 0)::BIGINT
FROM (
    SELECT as_of, unnest(['top_stories', 'trending_domains', 'top_articles', 'summary_metrics']) AS sheet FROM moments
)
LEFT JOIN figures USING (as_of, sheet)
GROUP BY as_of, sheet
