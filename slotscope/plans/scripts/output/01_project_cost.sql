-- Jobs, failures and billed bytes per project from the unified jobs.
SELECT project_id, count(*) AS n_jobs, count_if(error_result IS NOT NULL) AS n_failed,
       coalesce(sum(total_bytes_billed), 0) AS bytes_billed, coalesce(sum(total_slot_ms), 0) AS slot_ms
FROM unified_jobs GROUP BY project_id
