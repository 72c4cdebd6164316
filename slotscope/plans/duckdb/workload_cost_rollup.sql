WITH u AS (
  SELECT * FROM query_jobs
  QUALIFY row_number() OVER (PARTITION BY job_id ORDER BY extract_run_id DESC) = 1
)
SELECT (CASE grouping(project_id, job_type, statement_type) WHEN 0 THEN 0 WHEN 1 THEN 1 WHEN 3 THEN 2 ELSE 3 END)::INTEGER AS level,
       project_id, job_type, statement_type, count(*)::BIGINT AS n_jobs,
       count(*) FILTER (WHERE error_result IS NOT NULL)::BIGINT AS n_failed,
       coalesce(sum(total_bytes_billed), 0)::BIGINT AS bytes_billed,
       coalesce(sum(total_slot_ms), 0)::BIGINT AS slot_ms
FROM u GROUP BY ROLLUP (project_id, job_type, statement_type)
