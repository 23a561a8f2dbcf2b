SELECT 'stories' AS source_name, *, 0 AS reactions_count FROM (${story_load_hourly})
UNION ALL BY NAME
SELECT 'articles' AS source_name, * EXCLUDE (reading_time, tags), 0 AS score FROM (${article_load_daily})
