WITH appearances AS (
    SELECT batch_id, id AS item_id,
           row_number() OVER (PARTITION BY batch_id
               ORDER BY endpoint != 'topstories.json', payload_key, position) AS number
    FROM (${listed_ids})
    WHERE kind = 'feed'
)
SELECT batch_id, item_id, row_number() OVER (PARTITION BY batch_id ORDER BY min(number)) AS fetch_order,
       (batch_id, 'item/' || item_id || '.json') IN (SELECT (batch_id, endpoint) FROM story_payloads) AS landed
FROM appearances
GROUP BY batch_id, item_id
