-- Every occurrence of a keyword in the title of a valid post.
SELECT * FROM (
    SELECT source_name, source_item_id, posted_at, date_trunc('week', posted_at)::DATE AS week_start,
           lower(unnest(string_split_regex(title, '[^a-zA-Z0-9]+'))) AS keyword
    FROM (${posts})
    WHERE is_valid
)
WHERE length(keyword) >= 3 AND keyword NOT IN (
    -- The stop words.
    'and', 'are', 'for', 'from', 'has', 'have', 'how', 'its', 'new', 'that', 'the', 'this', 'was', 'what', 'when',
        'with',
    'you', 'your', 'using', 'use', 'into', 'over', 'under', 'after', 'before', 'about', 'more', 'less', 'not', 'can',
        'will'
)
