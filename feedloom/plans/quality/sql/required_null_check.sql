SELECT source_name, count(source_item_id) AS row_count, row_count - count(title) AS null_titles,
       row_count - count(url) AS null_urls, row_count - count(score) AS null_scores,
       row_count - count(title || url || score) AS null_rows, null_rows / nullif(row_count, 0) AS null_rate,
       null_rows = 0 AS passed
FROM (${checked_posts})
GROUP BY source_name
