WITH u AS (
  SELECT * FROM query_jobs
  QUALIFY row_number() OVER (PARTITION BY job_id ORDER BY extract_run_id DESC) = 1
), g AS (
  SELECT project_id, job_type, statement_type, count(*)::BIGINT AS n_jobs,
         count(*) FILTER (WHERE error_result IS NOT NULL)::BIGINT AS n_failed,
         count(*) FILTER (WHERE cache_hit)::BIGINT AS n_cache_hits,
         coalesce(sum(total_bytes_processed), 0)::BIGINT AS bytes_processed
  FROM u GROUP BY 1, 2, 3
)
SELECT *, n_jobs / sum(n_jobs) OVER (PARTITION BY project_id) AS share_of_project FROM g
