SELECT batch_id, count(*) AS response_count,
       count(*) FILTER (endpoint IN ('topstories.json', 'beststories.json')) AS feed_count,
       count(*) FILTER (starts_with(endpoint, 'item/')) AS item_count,
       feed_count >= 2 AND item_count > 0 AS passed,
       CASE WHEN feed_count < 2 THEN 'feeds' WHEN item_count = 0 THEN 'items' END AS failure
FROM (SELECT DISTINCT * FROM story_payloads)
GROUP BY batch_id
