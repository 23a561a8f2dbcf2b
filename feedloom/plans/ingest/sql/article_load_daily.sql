SELECT source_item_id, author_username AS author,
       coalesce(nullif(lower(split_part(regexp_replace(url, '^https?://', ''), '/', 1)), ''), 'unknown') AS domain,
       strftime(published_at, '%Y%m%d')::INT AS date_key, hour(published_at)::INT AS hour_key,
       comments_count, reactions_count, reading_time,
       list_sort(list_distinct(flatten(list(tags) OVER (PARTITION BY source_item_id)))) AS tags,
       count(DISTINCT date_trunc('hour', processed_at)) OVER (PARTITION BY source_item_id) AS snapshot_count
FROM (${article_versions})
WHERE is_valid AND year(published_at) BETWEEN 2020 AND 2035
  AND payload_key IN (SELECT payload_key FROM (${loaded_envelopes}) WHERE source_name = 'articles')
QUALIFY row_number() OVER (PARTITION BY source_item_id ORDER BY processed_at DESC, payload_key DESC) = 1
