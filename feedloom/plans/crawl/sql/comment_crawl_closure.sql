WITH RECURSIVE listed AS MATERIALIZED (${listed_ids}),
walk AS (
    SELECT DISTINCT batch_id, id AS item_id, []::BIGINT[] AS path FROM listed WHERE kind = 'feed'
    UNION
    SELECT walk.batch_id, listed.id, list_append(path, listed.id)
    FROM walk JOIN listed ON listed.batch_id = walk.batch_id AND listed.endpoint = 'item/' || walk.item_id || '.json'
    WHERE NOT list_contains(path, listed.id)
)
SELECT batch_id, item_id, min(len(path))::INT AS depth,
       (batch_id, 'item/' || item_id || '.json') IN (SELECT (batch_id, endpoint) FROM story_payloads) AS landed
FROM walk
WHERE len(path) > 0
GROUP BY batch_id, item_id
