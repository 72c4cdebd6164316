WITH u AS (
  SELECT * FROM query_jobs
  QUALIFY row_number() OVER (PARTITION BY job_id ORDER BY extract_run_id DESC) = 1
), r AS (
  SELECT DISTINCT job_id, user_email, total_bytes_processed, creation_time,
         t.project_id || '.' || t.dataset_id || '.' || t.table_id AS tn
  FROM (SELECT *, unnest(referenced_tables) AS t FROM u WHERE job_type = 'QUERY') WHERE t IS NOT NULL
)
SELECT a.tn AS table_a, b.tn AS table_b, count(*)::BIGINT AS n_queries,
       count(DISTINCT lower(trim(a.user_email)))::BIGINT AS n_users,
       sum(a.total_bytes_processed)::BIGINT AS total_bytes
FROM r a JOIN r b ON a.job_id = b.job_id AND a.tn < b.tn GROUP BY 1, 2
