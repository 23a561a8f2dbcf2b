SELECT story.source_item_id, count(depth) AS stored_comments, count(*) FILTER (depth = 1) AS direct_replies,
       coalesce(max(depth), 0) AS max_depth, coalesce(max(branch_size), 0) AS largest_branch,
       count(DISTINCT path.author_username) AS participants, max(path.posted_at) AS last_comment_at,
       comments_count - stored_comments AS missing_comments
FROM (${stories}) AS story
LEFT JOIN (SELECT *, count(*) OVER (PARTITION BY branch) AS branch_size FROM (${comment_paths})) AS path
    ON path.top = story.source_item_id
GROUP BY story.source_item_id, comments_count
