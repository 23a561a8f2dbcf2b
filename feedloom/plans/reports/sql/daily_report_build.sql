SELECT timezone('Asia/Yangon', ${as_of})::DATE AS report_date, ${summary_figures},
       (SELECT count(*) FROM (${report_top_stories})) AS top_story_count,
       (SELECT count(*) FROM (${report_trending_domains})) AS top_domain_count,
       (SELECT count(*) FROM (${report_top_articles})) AS top_article_count
FROM (${stories})
WHERE posted_at >= ${as_of} - INTERVAL 24 HOURS
