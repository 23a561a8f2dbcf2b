WITH typed AS (
    SELECT payload_key, field['id'].text AS id, coalesce(id, 'None') AS source_item_id,
           coalesce(field['type'].clean, 'story') AS content_type, field['parent'].text AS parent_item_id,
           field['by'].clean AS author_username, field['title'].clean AS title, field['text'].clean AS text,
           coalesce(field['url'].clean, CASE WHEN content_type = 'story'
               THEN 'https://stories.example/item?id=' || id END) AS url,
           CASE WHEN field['time'].whole BETWEEN -62135596800 AND 253402300799
               THEN make_timestamptz(field['time'].whole * 1000000)
           END AS posted_at,
           coalesce(try_cast(field['score'].whole AS INT), 0) AS score,
           coalesce(try_cast(field['descendants'].whole AS INT), 0) AS comments_count,
           list_filter([
               CASE WHEN field['time'].text IS NOT NULL AND posted_at IS NULL THEN 'time:invalid' END,
               CASE WHEN id IS NULL THEN 'id:missing' END,
               CASE WHEN content_type = 'story' AND title IS NULL THEN 'title:missing' END
           ], lambda error: error IS NOT NULL) AS errors
    FROM (${payload_fields})
    WHERE route = 'item'
)
SELECT * EXCLUDE (id, errors), len(errors) = 0 AS is_valid, errors AS validation_errors FROM typed
