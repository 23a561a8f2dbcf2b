WITH RECURSIVE partners AS (
    SELECT sender AS author, receiver AS partner FROM (${replies})
    INTERSECT
    SELECT receiver, sender FROM (${replies})
),
reached AS (
    SELECT author, author AS origin FROM partners GROUP BY author HAVING author < min(partner)
    UNION
    SELECT partner, origin FROM reached JOIN partners USING (author) WHERE origin < partner
)
SELECT author, partner_count, circle_id, count(*) OVER (PARTITION BY circle_id) AS circle_size
FROM (SELECT author, count(*) AS partner_count FROM partners GROUP BY author)
JOIN (SELECT author, min(origin) AS circle_id FROM reached GROUP BY author) USING (author)
