WITH u AS (
  SELECT * FROM query_jobs
  QUALIFY row_number() OVER (PARTITION BY job_id ORDER BY extract_run_id DESC) = 1
)
SELECT job_id, project_id, user_email, creation_time, start_time, end_time, job_type, statement_type, priority, state, error_result, query, total_bytes_processed, total_bytes_billed, total_slot_ms, cache_hit, reservation_id, parent_job_id, referenced_tables, destination_table, labels,
       strftime((SELECT max(creation_time) FROM query_jobs) + INTERVAL 1 MICROSECOND, '%Y%m%d_%H%M%S') AS run_id
FROM u
