-- One row per job_id: the row of its greatest extract_run_id.
SELECT job_id, project_id, user_email, creation_time, start_time, end_time, job_type,
       statement_type, priority, state, error_result, query, total_bytes_processed,
       total_bytes_billed, total_slot_ms, cache_hit, reservation_id, parent_job_id,
       referenced_tables, destination_table, labels, extract_run_id, extracted_at
FROM query_jobs
QUALIFY row_number() OVER (PARTITION BY job_id ORDER BY extract_run_id DESC) = 1
