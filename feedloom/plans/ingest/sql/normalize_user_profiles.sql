WITH typed AS (
    SELECT payload_key, field['id'].clean AS username, field['about'].clean AS about,
           coalesce(try_cast(field['karma'].whole AS INT), 0) AS karma,
           CASE WHEN field['created'].whole BETWEEN -62135596800 AND 253402300799
               THEN make_timestamptz(field['created'].whole * 1000000)
           END AS account_created_at,
           list_filter([
               CASE WHEN username IS NULL THEN 'id:missing' END,
               CASE WHEN field['created'].text IS NOT NULL AND account_created_at IS NULL THEN 'created:invalid' END
           ], lambda error: error IS NOT NULL) AS errors
    FROM (${payload_fields})
    WHERE route = 'user'
)
SELECT * EXCLUDE (errors), len(errors) = 0 AS is_valid, errors AS validation_errors FROM typed
