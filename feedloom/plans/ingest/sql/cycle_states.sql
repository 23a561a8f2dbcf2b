-- Common table expressions: the three daily cycles, their batches, and the silver, facts and checks after each.
cycles AS (
    SELECT ${as_of} + to_days(day) AS as_of, day = 3 AS is_last, unnest(['stories', 'articles']) AS source_name
    FROM (VALUES (1), (2), (3)) AS days(day)
),
batches AS (
    SELECT source_name, batch_id, passed, landed_at, min(as_of) AS loaded_at
    FROM (SELECT source_name, batch_id, max(ingested_at) AS landed_at FROM (${envelopes}) GROUP BY ALL)
    JOIN (${batch_verdicts}) USING (source_name, batch_id)
    JOIN cycles USING (source_name)
    WHERE as_of >= landed_at OR is_last
    GROUP BY ALL
),
so_far AS (
    SELECT *, row_number() OVER (ORDER BY payload_key IS NOT NULL, processed_at, payload_key) AS recency
    FROM (${content_versions}) JOIN cycles USING (source_name) LEFT JOIN batches USING (source_name, batch_id)
    WHERE payload_key IS NULL OR (in_bronze AND loaded_at <= as_of)
),
silver AS (
    SELECT * FROM so_far WHERE fits_silver
    QUALIFY recency = max(recency) OVER (PARTITION BY as_of, source_name, source_item_id)
),
facts AS (
    SELECT * FROM so_far WHERE fits_gold
    QUALIFY recency = max(recency) OVER (PARTITION BY as_of, source_name, source_item_id)
),
checks AS (
    SELECT as_of, source_name,
           coalesce(max(posted_at) < as_of - INTERVAL 2 HOURS, true) AS is_stale,
           count(*) FILTER (days_ago = 0) AS today,
           count(*) FILTER (days_ago BETWEEN 1 AND 7)
               / greatest(count(DISTINCT days_ago) FILTER (days_ago BETWEEN 1 AND 7), 1) AS usual,
           today = 0 OR today < usual / 2 AS is_thin, bool_or(title IS NULL OR url IS NULL) AS has_nulls,
           is_stale::INT + is_thin::INT + has_nulls::INT AS failed
    FROM (SELECT *, as_of::DATE - posted_at::DATE AS days_ago FROM silver WHERE is_post)
    GROUP BY as_of, source_name
)
