-- The status of the job `dag_id` whose latest run has the given `state`.
CASE
    WHEN dag_id NOT IN (SELECT dag_id FROM scheduler_jobs) THEN 'not_configured'
    WHEN state IS NULL THEN 'missing'
    WHEN lower(state) = 'success' THEN 'success'
    WHEN lower(state) IN ('running', 'queued', 'scheduled') THEN 'running'
    ELSE 'failed'
END
