SELECT page.batch_id, id AS article_id, min(page.ingested_at) AS listed_at, min(detail.ingested_at) AS detail_at,
       if(detail_at IS NULL, 'missing', 'late') AS outcome
FROM (${listed_ids}) AS page
LEFT JOIN article_payloads AS detail ON detail.batch_id = page.batch_id AND detail.endpoint = 'articles/' || id
WHERE kind = 'page'
GROUP BY page.batch_id, id
HAVING detail_at IS NULL OR detail_at > listed_at + INTERVAL 600 SECONDS
