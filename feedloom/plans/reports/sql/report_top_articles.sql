SELECT timezone('Asia/Yangon', ${as_of})::DATE AS report_date, source_item_id AS article_id,
       row_number() OVER (ORDER BY reactions_count DESC, comments_count DESC, source_item_id) AS rank, title,
       concat('{', array_to_string(list_transform(tags, lambda tag:
           CASE WHEN tag IS NULL THEN 'NULL'
                WHEN lower(tag) IN ('', 'null') OR regexp_matches(tag, '[\t-\r ,{}"\\]')
                    THEN '"' || replace(replace(tag, '\', '\\'), '"', '\"') || '"'
                ELSE tag END
       ), ','), '}') AS tags,
       reactions_count AS reactions, comments_count AS comments, url, published_at
FROM article_content
WHERE published_at >= ${as_of} - INTERVAL 24 HOURS
QUALIFY rank <= 20
