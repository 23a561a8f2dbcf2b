-- One row per answer to a stored item of another author.
SELECT reply.author_username AS sender, parent.author_username AS receiver
FROM story_content AS reply JOIN story_content AS parent ON parent.source_item_id = reply.parent_item_id
WHERE reply.content_type = 'comment' AND sender != receiver
