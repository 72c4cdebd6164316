WITH j AS (
  SELECT q.*, r.run_id IS NOT NULL AS known FROM query_jobs q
  LEFT JOIN (SELECT DISTINCT run_id FROM extract_runs WHERE module = 'logs') r ON r.run_id = q.extract_run_id
), c AS (
  SELECT job_id, extract_run_id, creation_time, 'empty_job_id' AS reason FROM j WHERE job_id IS NULL OR trim(job_id) = ''
  UNION ALL SELECT job_id, extract_run_id, creation_time, 'bad_state' FROM j
    WHERE state IS NULL OR state NOT IN ('PENDING', 'RUNNING', 'DONE')
  UNION ALL SELECT job_id, extract_run_id, creation_time, 'start_before_creation' FROM j WHERE start_time < creation_time
  UNION ALL SELECT job_id, extract_run_id, creation_time, 'end_before_start' FROM j WHERE end_time < start_time
  UNION ALL SELECT job_id, extract_run_id, creation_time, 'done_without_end' FROM j WHERE state = 'DONE' AND end_time IS NULL
  UNION ALL SELECT job_id, extract_run_id, creation_time, 'query_without_text' FROM j
    WHERE job_type = 'QUERY' AND (query IS NULL OR NOT regexp_matches(query, '\S'))
  UNION ALL SELECT job_id, extract_run_id, creation_time, 'negative_bytes' FROM j
    WHERE total_bytes_processed < 0 OR total_bytes_billed < 0 OR total_slot_ms < 0
  UNION ALL SELECT job_id, extract_run_id, creation_time, 'unknown_run' FROM j WHERE NOT known
)
SELECT DISTINCT job_id, extract_run_id, reason, creation_time FROM c
