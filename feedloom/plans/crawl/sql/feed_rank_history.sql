SELECT endpoint AS feed, id AS item_id, count(DISTINCT payload_key) AS listing_count,
       count(DISTINCT date_trunc('hour', ingested_at)) AS hours_listed,
       min(ingested_at) AS first_listed_at, max(ingested_at) AS last_listed_at, min(position)::INT AS best_rank,
       first(position ORDER BY ingested_at DESC, payload_key DESC, position)::INT AS last_rank
FROM (${listed_ids})
WHERE kind = 'feed'
GROUP BY ALL
