WITH u AS (
  SELECT * FROM query_jobs
  QUALIFY row_number() OVER (PARTITION BY job_id ORDER BY extract_run_id DESC) = 1
)
SELECT project_id, md5(query) AS text_md5, count(*)::BIGINT AS n_runs,
       count(DISTINCT lower(trim(user_email)))::BIGINT AS n_users,
       count(*) FILTER (WHERE cache_hit)::BIGINT AS n_cache_hits, sum(total_bytes_processed)::BIGINT AS total_bytes,
       min(creation_time) AS first_run, max(creation_time) AS last_run
FROM u WHERE job_type = 'QUERY' AND statement_type = 'SELECT' AND query IS NOT NULL AND error_result IS NULL
GROUP BY project_id, query HAVING count(*) >= 2
