-- The envelopes of both sources, each once, with their route and their payload as JSON if it is valid.
SELECT *, CASE WHEN json_valid(payload) THEN payload::JSON END AS body,
       CASE
           WHEN source_name = 'stories' AND starts_with(endpoint, 'item/') THEN 'item'
           WHEN source_name = 'stories' AND starts_with(endpoint, 'user/') THEN 'user'
           WHEN source_name = 'articles' AND regexp_full_match(endpoint, 'articles/[0-9]+') THEN 'article'
       END AS route
FROM (SELECT 'stories' AS source_name, * FROM story_payloads UNION SELECT 'articles', * FROM article_payloads)
