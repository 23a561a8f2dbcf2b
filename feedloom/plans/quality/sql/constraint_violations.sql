WITH readings AS (SELECT DISTINCT * FROM metric_readings),
counts AS (
    SELECT 'envelope_not_null' AS constraint_name, count(DISTINCT payload_key) AS violation_count
    FROM article_payloads WHERE endpoint IS NULL OR payload IS NULL
    UNION ALL
    SELECT 'envelope_unique',
        count(DISTINCT payload_key) - count(DISTINCT (batch_id, endpoint, coalesce(source_item_id, '')))
    FROM story_payloads
    UNION ALL
    SELECT 'content_type_allowed', count(*)
    FROM (${normalize_story_items}) WHERE content_type NOT IN ('story', 'comment', 'job')
    UNION ALL
    SELECT 'parent_exists', count(parent_item_id)
    FROM story_content WHERE parent_item_id NOT IN (SELECT source_item_id FROM story_content)
    UNION ALL
    SELECT 'story_date_in_calendar', count(*) FROM (${stories}) WHERE year(posted_at) NOT BETWEEN 2020 AND 2035
    UNION ALL
    SELECT 'article_date_in_calendar', count(*) FROM article_content WHERE year(published_at) NOT BETWEEN 2020 AND 2035
    UNION ALL
    SELECT 'snapshot_unique', count(*) - count(DISTINCT (source_name, source_item_id, date_trunc('hour', observed_at)))
    FROM readings
    UNION ALL
    SELECT 'snapshot_item_exists', count(*)
    FROM readings
    WHERE NOT (source_name = 'stories' AND source_item_id IN (SELECT source_item_id FROM story_content))
      AND NOT (source_name = 'articles' AND source_item_id IN (SELECT source_item_id FROM article_content))
)
SELECT *, violation_count = 0 AS passed FROM counts
