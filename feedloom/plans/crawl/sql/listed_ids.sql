-- Every integer id in a feed, on a list page or among an item's kids, with its position from 1.
WITH lists AS (
    SELECT batch_id, payload_key, endpoint, ingested_at,
           CASE WHEN route = 'item' THEN 'kids'
                WHEN source_name = 'stories' AND endpoint IN ('topstories.json', 'beststories.json') THEN 'feed'
                WHEN source_name = 'articles' AND regexp_matches(endpoint, '^articles(\?|/latest)')
                    THEN 'page' END AS kind,
           if(kind = 'kids', body -> '$.kids', body) -> '$[*]' AS elements
    FROM (${envelopes})
    WHERE kind IS NOT NULL
),
listed AS (
    SELECT * EXCLUDE (element), if(kind = 'page', element -> '$.id', element) AS written
    FROM (SELECT * EXCLUDE (elements), unnest(elements) AS element, generate_subscripts(elements, 1) AS position
        FROM lists)
)
SELECT * EXCLUDE (written), try_cast(written::VARCHAR AS BIGINT) AS id
FROM listed
WHERE json_type(written) IN ('BIGINT', 'UBIGINT') AND id IS NOT NULL
