SELECT source_item_id, title, author, score, comments_count,
       (round((epoch_us(${as_of}) - epoch_us(posted_at)) / 36e6) / 100)::DECIMAL(18, 2) AS hours_since_posted
FROM (${stories})
WHERE is_valid AND posted_at >= ${as_of} - INTERVAL 24 HOURS
ORDER BY score DESC, comments_count DESC, source_item_id
LIMIT 20
