WITH counts AS (
    SELECT batch_id, count(*) FILTER (endpoint IS NULL OR payload IS NULL) AS malformed_count,
           count(*) FILTER (starts_with(endpoint, 'articles?per_page=50&top=7')) AS top_count,
           count(*) FILTER (starts_with(endpoint, 'articles?tag=')) AS tag_count,
           count(*) FILTER (starts_with(endpoint, 'articles/latest')) AS latest_page_count,
           count(source_item_id) FILTER (starts_with(endpoint, 'articles/')) AS detail_count,
           CASE WHEN malformed_count > 0 THEN 'malformed' WHEN top_count != 1 THEN 'top' WHEN tag_count != 8 THEN 'tag'
                WHEN latest_page_count < 5 THEN 'latest' WHEN detail_count < 500 THEN 'detail' END AS failure
    FROM (SELECT DISTINCT * FROM article_payloads)
    GROUP BY batch_id
)
SELECT * EXCLUDE (failure), failure IS NULL AS passed, failure FROM counts
