SELECT check_date AS status_date, min(load_status) FILTER (source_name = 'stories') AS story_status,
       min(load_status) FILTER (source_name = 'articles') AS article_status,
       coalesce(
           string_agg(source_name || ' ' || check_name, ', '
               ORDER BY source_name DESC, check_name = 'null_rate_check', check_name)
               FILTER (load_status = 'success' AND NOT passed),
           ''
       ) AS failed_checks,
       if(bool_and(load_status = 'success' AND passed), 'success', 'failed') AS quality_status,
       CASE WHEN bool_and(load_status != 'success') THEN 'CRITICAL' WHEN quality_status = 'failed'
           THEN 'WARNING' END AS severity
FROM (${gated_results})
GROUP BY check_date
