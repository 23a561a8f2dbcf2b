WITH objects AS (SELECT *, count(*) OVER (PARTITION BY route) AS total FROM (${payload_fields}))
SELECT route, member.key AS field_name,
       CASE WHEN member.value.type = 'VARCHAR' THEN 'string'
            WHEN member.value.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(member.value.type) END AS json_type,
       count(*) AS payload_count, count(*) / min(total) AS share,
       min(ingested_at) AS first_seen_at, max(ingested_at) AS last_seen_at
FROM (SELECT route, ingested_at, total, unnest(map_entries(field)) AS member FROM objects)
WHERE member.key != '/user/username'
GROUP BY ALL
