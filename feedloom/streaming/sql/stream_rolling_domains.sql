SELECT window_start, domain, window_start + INTERVAL 24 HOURS AS window_end, count(*) AS share_count,
       sum(score)::BIGINT AS total_score
FROM (
    SELECT domain, score, date_trunc('hour', posted_at) - to_hours(unnest(range(24))) AS window_start
    FROM (${stories})
    WHERE domain IS NOT NULL AND posted_at IS NOT NULL
)
GROUP BY window_start, domain
