-- The summary's aggregates over stories.
count(score) AS story_count,
(round(100 * sum(score) / count(score)) / 100)::DECIMAL(18, 2) AS avg_score,
(round(100 * sum(comments_count) / count(score)) / 100)::DECIMAL(18, 2) AS avg_comments,
count(DISTINCT author) AS unique_authors,
count(DISTINCT domain) AS unique_domains
