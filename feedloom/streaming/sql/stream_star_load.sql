WITH admitted AS (
    SELECT source_name, batch_id
    FROM (${envelopes})
    WINDOW so_far AS (PARTITION BY source_name, batch_id ORDER BY payload_key)
    QUALIFY CASE source_name
        WHEN 'stories' THEN
            count(*) FILTER (endpoint IN ('topstories.json', 'beststories.json')) OVER so_far >= 2
            AND count(*) FILTER (starts_with(endpoint, 'item/')) OVER so_far > 0
        ELSE
            count(*) FILTER (endpoint IS NULL OR payload IS NULL) OVER so_far = 0
            AND count(*) FILTER (starts_with(endpoint, 'articles?per_page=50&top=7')) OVER so_far = 1
            AND count(*) FILTER (starts_with(endpoint, 'articles?tag=')) OVER so_far = 8
            AND count(*) FILTER (starts_with(endpoint, 'articles/latest')) OVER so_far >= 5
            AND count(source_item_id) FILTER (starts_with(endpoint, 'articles/')) OVER so_far >= 500
    END
)
SELECT source_name, source_item_id, date_trunc('hour', processed_at) AS snapshot_at, score, comments_count,
       first_value(author) OVER latest_first AS author, first_value(domain) OVER latest_first AS domain
FROM (${content_versions})
SEMI JOIN admitted USING (source_name, batch_id)
SEMI JOIN (${bronze_insert_ignore}) USING (source_name, payload_key)
WHERE fits_gold
WINDOW latest_first AS (PARTITION BY source_name, source_item_id ORDER BY processed_at DESC, payload_key DESC)
QUALIFY row_number() OVER (
    PARTITION BY source_name, source_item_id, snapshot_at ORDER BY processed_at DESC, payload_key DESC
) = 1
