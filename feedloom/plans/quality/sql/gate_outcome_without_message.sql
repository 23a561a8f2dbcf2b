-- The outcome of the day's quality gate apart from the wording of its message.
WITH today AS (
    SELECT source_name, 'freshness_check' AS check_name, passed AS ok, age_hours AS observed FROM (${freshness_check})
    UNION ALL
    SELECT source_name, 'row_count_anomaly_check', passed, today_count FROM (${row_count_check})
    UNION ALL
    SELECT source_name, 'null_rate_check', passed, null_rows FROM (${required_null_check})
)
SELECT check_date AS status_date, source_name, check_name, load_status,
       if(load_status = 'success', ok, NULL) AS passed, if(load_status = 'success', observed, NULL) AS observed_value,
       if(bool_and(load_status = 'success' AND ok) OVER (), 'success', 'failed') AS quality_status,
       CASE WHEN bool_and(load_status != 'success') OVER () THEN 'CRITICAL' WHEN quality_status = 'failed'
           THEN 'WARNING' END
           AS severity
FROM (${gated_results}) JOIN today USING (source_name, check_name)
WHERE check_date = (${as_of})::DATE
