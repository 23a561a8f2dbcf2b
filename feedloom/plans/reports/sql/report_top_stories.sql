SELECT timezone('Asia/Yangon', ${as_of})::DATE AS report_date, source_item_id,
       row_number() OVER (ORDER BY score DESC, comments_count DESC, source_item_id)
           AS rank, title, author, score, comments_count,
       if(url != '', url, 'https://stories.example/item?id=' || source_item_id) AS url, posted_at
FROM (${stories})
WHERE posted_at >= ${as_of} - INTERVAL 24 HOURS
