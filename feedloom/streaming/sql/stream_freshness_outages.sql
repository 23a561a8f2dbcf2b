SELECT source_name, posted_at AS last_post_at, lead(posted_at) OVER (PARTITION BY source_name
    ORDER BY posted_at) AS next_post_at,
       (epoch_us(next_post_at) - epoch_us(posted_at)) / 36e8 - 2 AS stale_hours
FROM (${posts})
WHERE posted_at IS NOT NULL
QUALIFY stale_hours > 0
