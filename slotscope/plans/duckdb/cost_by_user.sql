WITH u AS (
  SELECT * FROM query_jobs
  QUALIFY row_number() OVER (PARTITION BY job_id ORDER BY extract_run_id DESC) = 1
)
SELECT lower(trim(user_email)) AS "user", count(*)::BIGINT AS n_jobs,
       count(*) FILTER (WHERE job_type = 'QUERY')::BIGINT AS n_query_jobs,
       count(*) FILTER (WHERE error_result IS NOT NULL)::BIGINT AS n_failed,
       coalesce(sum(total_bytes_billed), 0)::BIGINT AS bytes_billed,
       coalesce(sum(total_slot_ms), 0)::BIGINT AS slot_ms,
       count(DISTINCT project_id)::BIGINT AS n_projects
FROM u GROUP BY 1
