-- Every comment outside a loop, found downwards from the comments whose parent is no stored comment.
WITH RECURSIVE comments AS (SELECT * FROM story_content WHERE content_type = 'comment'),
paths AS (
    SELECT source_item_id, parent_item_id AS top, source_item_id AS branch, 1 AS depth, author_username, posted_at
    FROM comments
    WHERE parent_item_id IS NULL OR parent_item_id NOT IN (SELECT source_item_id FROM comments)
    UNION ALL
    SELECT child.source_item_id, top, branch, depth + 1, child.author_username, child.posted_at
    FROM paths JOIN comments AS child ON child.parent_item_id = paths.source_item_id
)
SELECT * FROM paths
