SELECT q.* FROM query_jobs q
WHERE job_id IS NOT NULL AND trim(job_id) <> ''
  AND state IN ('PENDING', 'RUNNING', 'DONE')
  AND NOT coalesce(start_time < creation_time, false)
  AND NOT coalesce(end_time < start_time, false)
  AND NOT (state = 'DONE' AND end_time IS NULL)
  AND extract_run_id IN (SELECT run_id FROM extract_runs WHERE module = 'logs')
