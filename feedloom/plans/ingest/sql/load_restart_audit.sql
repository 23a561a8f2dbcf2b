WITH cleaned AS (
    SELECT 'stories' AS source_name, payload_key,
           coalesce(is_valid AND content_type = 'story' AND year(posted_at) BETWEEN 2020 AND 2035, false) AS is_fact
    FROM (${normalize_story_items})
    UNION ALL
    SELECT 'stories', payload_key, false FROM (${normalize_user_profiles})
    UNION ALL
    SELECT 'articles', payload_key, is_valid AND year(published_at) BETWEEN 2020 AND 2035 FROM (${normalize_articles})
)
SELECT source_name, batch_id,
       CASE WHEN NOT passed THEN 'rejected' WHEN source_name = 'articles' AND count(is_fact) = 0 THEN 'failed'
            ELSE 'success' END AS status,
       count(payload_key) AS bronze_count, count(is_fact) AS silver_count, count(*) FILTER (is_fact) AS gold_count
FROM (${batch_verdicts})
LEFT JOIN (${loaded_envelopes}) USING (source_name, batch_id)
LEFT JOIN cleaned USING (source_name, payload_key)
GROUP BY source_name, batch_id, passed
