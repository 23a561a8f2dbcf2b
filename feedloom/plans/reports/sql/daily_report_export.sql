SELECT sheet, position, coalesce(label, '') AS label, value::DECIMAL(18, 2) AS value
FROM (
    SELECT 'top_stories' AS sheet, rank AS position, title AS label, score AS value FROM (${report_top_stories})
    UNION ALL
    SELECT 'trending_domains', rank, domain, share_count FROM (${report_trending_domains})
    UNION ALL
    SELECT 'top_articles', rank, title, reactions FROM (${report_top_articles})
    UNION ALL
    SELECT 'summary', unnest(range(1, 6)),
           unnest(['story_count', 'avg_score', 'avg_comments', 'unique_authors', 'unique_domains']),
           unnest([story_count, avg_score, avg_comments, unique_authors, unique_domains])
    FROM (${daily_report_build})
)
