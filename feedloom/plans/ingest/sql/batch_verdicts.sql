-- Whether each batch of either source passed validation.
SELECT 'stories' AS source_name, batch_id, passed FROM (${validate_story_batches})
UNION ALL
SELECT 'articles', batch_id, passed FROM (${validate_article_batches})
