SELECT dag_id, ${run_status} AS status, run_key, run_after
FROM scheduler_jobs FULL JOIN scheduler_runs USING (dag_id)
QUALIFY row_number() OVER (PARTITION BY dag_id
    ORDER BY run_after DESC NULLS LAST, logical_date DESC NULLS LAST, run_key DESC) = 1
