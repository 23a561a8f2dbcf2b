SELECT item.source_item_id,
       CASE WHEN root.source_item_id IS NOT NULL THEN 'rooted' WHEN path.depth IS NULL
           THEN 'loop' ELSE 'orphan' END AS outcome,
       root.source_item_id AS root_item_id, CASE WHEN outcome = 'rooted' THEN path.depth END AS depth
FROM story_content AS item
LEFT JOIN (${comment_paths}) AS path ON path.source_item_id = item.source_item_id
LEFT JOIN story_content AS root ON root.source_item_id = path.top
WHERE item.content_type = 'comment'
