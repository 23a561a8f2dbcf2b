WITH errors AS (
    SELECT 'item' AS route, payload_key, validation_errors FROM (${normalize_story_items})
    UNION ALL
    SELECT 'user', payload_key, validation_errors FROM (${normalize_user_profiles})
    UNION ALL
    SELECT 'article', payload_key, validation_errors FROM (${normalize_articles})
),
explained AS (
    SELECT route, ingested_at::DATE AS ingest_date, batch_id,
           count(*) OVER (PARTITION BY route, ingested_at::DATE) AS route_total,
           CASE WHEN body IS NULL THEN ['unparsable'] WHEN json_type(body) != 'OBJECT' THEN ['not_object']
                ELSE validation_errors END AS reasons
    FROM (${envelopes}) LEFT JOIN errors USING (route, payload_key)
    WHERE route IS NOT NULL
)
SELECT route, ingest_date, reason, count(*) AS envelope_count, count(DISTINCT batch_id) AS batch_count, route_total
FROM (SELECT *, unnest(reasons) AS reason FROM explained)
GROUP BY ALL
