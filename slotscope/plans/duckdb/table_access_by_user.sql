WITH u AS (
  SELECT * FROM query_jobs
  QUALIFY row_number() OVER (PARTITION BY job_id ORDER BY extract_run_id DESC) = 1
), r AS (
  SELECT DISTINCT job_id, user_email, total_bytes_processed, creation_time,
         t.project_id || '.' || t.dataset_id || '.' || t.table_id AS tn
  FROM (SELECT *, unnest(referenced_tables) AS t FROM u WHERE job_type = 'QUERY') WHERE t IS NOT NULL
)
SELECT lower(trim(user_email)) AS "user", tn AS "table", count(*)::BIGINT AS n_queries,
       coalesce(sum(total_bytes_processed), 0)::BIGINT AS total_bytes,
       min(creation_time) AS first_read, max(creation_time) AS last_read
FROM r GROUP BY 1, 2
