SELECT timezone('Asia/Yangon', ${as_of})::DATE AS report_date, domain,
       row_number() OVER (ORDER BY count(*) DESC, sum(score) DESC, domain) AS rank,
       count(*) AS share_count, sum(score)::BIGINT AS total_score
FROM (${stories})
WHERE domain IS NOT NULL AND posted_at >= ${as_of} - INTERVAL 24 HOURS
GROUP BY domain
QUALIFY rank <= 20
