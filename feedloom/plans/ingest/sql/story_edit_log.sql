SELECT payload_key, field_name, source_item_id, processed_at AS changed_at,
       lag(new_value) OVER (PARTITION BY source_item_id, field_name ORDER BY processed_at, payload_key) AS old_value,
       new_value
FROM (
    SELECT *, unnest(['title', 'url']) AS field_name, unnest([title, url]) AS new_value
    FROM (${item_versions})
    WHERE is_valid AND content_type = 'story'
)
QUALIFY old_value != new_value
