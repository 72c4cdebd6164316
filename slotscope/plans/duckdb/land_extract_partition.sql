SELECT extract_run_id AS run_id, * EXCLUDE (extract_run_id) FROM query_jobs
WHERE extract_run_id = (SELECT max(extract_run_id) FROM query_jobs)
