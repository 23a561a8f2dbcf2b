WITH chosen AS (
    SELECT payload_key, field,
           CASE WHEN field['published_timestamp'].filled THEN field['published_timestamp'].text
                ELSE field['published_at'].text END AS published,
           CASE WHEN field['tag_list'].filled THEN field['tag_list'] WHEN field['tags'].filled
               THEN field['tags'] END AS given
    FROM (${payload_fields})
    WHERE route = 'article'
),
typed AS (
    SELECT payload_key, coalesce(field['id'].text, 'None') AS source_item_id,
           CASE WHEN field['/user/username'].clean IS NOT NULL THEN field['/user/username'].text END AS author_username,
           CASE WHEN field['title'].clean IS NOT NULL THEN field['title'].text END AS title,
           field['description'].text AS description,
           CASE WHEN field['url'].clean IS NOT NULL THEN field['url'].text END AS url,
           CASE WHEN regexp_full_match(published,
               '\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3]):\d\d(:\d\d(\.\d+)?)?(Z|[+-]\d\d:?\d\d)?)?')
               THEN try_cast(published AS TIMESTAMPTZ)
           END AS published_at,
           greatest(try_cast(field['comments_count'].whole AS INT), 0) AS comments_count,
           greatest(try_cast(field['public_reactions_count'].whole AS INT), 0) AS reactions_count,
           greatest(try_cast(field['reading_time_minutes'].whole AS INT), 0) AS reading_time,
           CASE given.type
               WHEN 'VARCHAR' THEN regexp_extract_all(given.text, '[^,\t-\r\x85\pZ]([^,]*[^,\t-\r\x85\pZ])?')
               WHEN 'ARRAY' THEN given.value ->> '$[*]'
               ELSE []
           END AS tags,
           list_filter([
               CASE WHEN field['id'].text IS NULL THEN 'id:null' END,
               CASE WHEN title IS NULL THEN 'title:null_or_invalid' END,
               CASE WHEN url IS NULL THEN 'url:null_or_invalid' END,
               CASE WHEN author_username IS NULL THEN 'user.username:null_or_invalid' END,
               CASE WHEN published IS NOT NULL AND published_at IS NULL THEN 'published_at:invalid_type' END,
               CASE WHEN published_at IS NULL THEN 'published_at:null' END,
               CASE WHEN given.type NOT IN ('VARCHAR', 'ARRAY') THEN 'tags:invalid_type' END
           ], lambda error: error IS NOT NULL) AS errors
    FROM chosen
)
SELECT * EXCLUDE (errors), len(errors) = 0 AS is_valid, errors AS validation_errors FROM typed
