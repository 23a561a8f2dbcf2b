SELECT source_name, timezone('Asia/Yangon', posted_at)::DATE AS local_date,
       row_number() OVER (PARTITION BY source_name, local_date
           ORDER BY score DESC, comments_count DESC, source_item_id)::INT AS rank,
       source_item_id, CASE WHEN length(title) > 45 THEN left(title, 42) || '...' ELSE coalesce(title, '') END AS label,
       score, comments_count
FROM (${posts})
WHERE is_valid AND posted_at IS NOT NULL
QUALIFY rank <= 10
