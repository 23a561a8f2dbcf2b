SELECT body ->> '$.by' AS username, count(DISTINCT endpoint) AS item_count, min(ingested_at) AS first_seen_at
FROM (${envelopes})
WHERE route = 'item' AND json_type(body, '$.by') = 'VARCHAR' AND username != ''
  AND username NOT IN (SELECT username FROM user_profiles)
  AND 'user/' || username || '.json' NOT IN (SELECT endpoint FROM story_payloads)
GROUP BY username
