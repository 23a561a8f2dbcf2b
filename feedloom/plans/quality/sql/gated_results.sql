-- Every past check with the status of its source's load on that day.
SELECT result.*, coalesce(status, 'not_configured') AS load_status
FROM (${quality_results_backfill}) AS result
LEFT JOIN (${daily_run_status})
    ON status_date = check_date AND dag_id = if(source_name = 'stories', 'story_load', 'article_load')
