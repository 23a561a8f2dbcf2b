SELECT dag_id, status_date, count(run_key) OVER (PARTITION BY dag_id, status_date) AS run_count, run_key, ${run_status}
    AS status
FROM (
    SELECT dag_id, DATE '2025-12-01' + unnest(range(46))::INT AS status_date
    FROM (SELECT dag_id FROM scheduler_jobs UNION SELECT dag_id FROM scheduler_runs)
)
LEFT JOIN (
    SELECT *, run_after::DATE AS status_date FROM scheduler_runs UNION SELECT *, logical_date::DATE FROM scheduler_runs
) USING (dag_id, status_date)
QUALIFY row_number() OVER (
    PARTITION BY dag_id, status_date ORDER BY run_after DESC NULLS LAST, logical_date DESC NULLS LAST, run_key DESC
) = 1
