SELECT source_item_id, coalesce(author_username, 'unknown') AS author,
       coalesce(nullif(regexp_extract(url, '^([a-zA-Z][a-zA-Z0-9+.-]*:)?//([^/?#]*)', 2), ''), 'stories.example')
           AS domain,
       strftime(posted_at, '%Y%m%d')::INT AS date_key, hour(posted_at)::INT AS hour_key, score, comments_count,
       count(DISTINCT date_trunc('hour', processed_at)) OVER (PARTITION BY source_item_id) AS snapshot_count
FROM (${item_versions})
WHERE is_valid AND content_type = 'story' AND year(posted_at) BETWEEN 2020 AND 2035
  AND payload_key IN (SELECT payload_key FROM (${loaded_envelopes}) WHERE source_name = 'stories')
QUALIFY row_number() OVER (PARTITION BY source_item_id ORDER BY processed_at DESC, payload_key DESC) = 1
