SELECT extract_run_id AS run_id, count(*)::BIGINT AS n_rows, count(DISTINCT job_id)::BIGINT AS n_jobs
FROM query_jobs GROUP BY 1
