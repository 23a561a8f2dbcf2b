WITH fetched AS (SELECT batch_id, endpoint FROM article_payloads WHERE endpoint IS NOT NULL)
SELECT batch_id, id AS article_id, count(DISTINCT endpoint) AS page_count,
       (batch_id, 'articles/' || id) IN (SELECT (batch_id, endpoint) FROM fetched) AS has_detail,
       'articles/' || id IN (SELECT endpoint FROM fetched) AS ever_detailed
FROM (${listed_ids})
WHERE kind = 'page'
GROUP BY batch_id, id
