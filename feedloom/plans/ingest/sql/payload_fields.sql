-- One row per routed object payload. `field` maps each member to the ways in which it can be read.
WITH objects AS (SELECT * FROM (${envelopes}) WHERE route IS NOT NULL AND json_type(body) = 'OBJECT'),
members AS (
    SELECT route, payload_key, member.key AS name, member.value
    FROM objects, json_each(body) AS member
    QUALIFY member.id = max(member.id) OVER (PARTITION BY route, payload_key, member.key)
    UNION ALL
    SELECT route, payload_key, '/user/username', body -> '/user/username' FROM objects
),
readings AS (
    SELECT route, payload_key, name, value, json_type(value) AS type, value ->> '$' AS text,
           CASE WHEN type = 'VARCHAR'
               THEN nullif(regexp_replace(text, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g'), '')
           END AS clean,
           CASE
               WHEN type = 'BOOLEAN' THEN (text = 'true')::BIGINT
               WHEN type IN ('BIGINT', 'UBIGINT') THEN try_cast(text AS BIGINT)
               WHEN type = 'DOUBLE' THEN try_cast(trunc(try_cast(text AS DOUBLE)) AS BIGINT)
               WHEN regexp_full_match(clean, '[+-]?[0-9]+') THEN try_cast(clean AS BIGINT)
           END AS whole,
           CASE WHEN type = 'VARCHAR' THEN text != '' ELSE text NOT IN ('false', '0', '0.0', '[]', '{}') END AS filled
    FROM members
)
SELECT route, payload_key, batch_id, ingested_at,
       map_from_entries(list((name, struct_pack(value, type, text, clean, whole, filled)))) AS field
FROM objects JOIN readings USING (route, payload_key)
GROUP BY ALL
