SELECT domain, count(*) AS share_count, sum(score)::BIGINT AS total_score,
       (round(100 * total_score / share_count) / 100)::DECIMAL(18, 2) AS avg_score
FROM (${stories})
WHERE is_valid AND domain IS NOT NULL AND posted_at >= ${as_of} - INTERVAL 7 DAYS
GROUP BY domain
ORDER BY share_count DESC, total_score DESC, domain
LIMIT 20
