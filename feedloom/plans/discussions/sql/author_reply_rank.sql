WITH RECURSIVE replies AS (${replies}),
authors AS (
    SELECT author, sum(sent)::BIGINT AS replies_sent, sum(1 - sent)::BIGINT AS replies_received, count(*) OVER ()
        AS size
    FROM (SELECT sender AS author, 1 AS sent FROM replies UNION ALL SELECT receiver, 0 FROM replies)
    GROUP BY author
),
ranks AS (
    SELECT *, 0 AS step, 1 / size AS influence FROM authors
    UNION ALL
    SELECT author, replies_sent, replies_received, size, step + 1,
           0.15 / size + 0.85 * (coalesce(inflow, 0) + sum(if(replies_sent = 0, influence, 0)) OVER () / size)
    FROM ranks
    LEFT JOIN (
        SELECT receiver, sum(influence / replies_sent) AS inflow
            FROM ranks JOIN replies ON sender = author GROUP BY receiver
    ) ON receiver = author
    WHERE step < 20
)
SELECT author, replies_sent, replies_received, influence FROM ranks WHERE step = 20
