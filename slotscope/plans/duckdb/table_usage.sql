-- Queries, users, bytes and last use per table read by unified QUERY jobs.
WITH u AS (
  SELECT * FROM query_jobs
  QUALIFY row_number() OVER (PARTITION BY job_id ORDER BY extract_run_id DESC) = 1
), r AS (
  SELECT DISTINCT job_id, user_email, total_bytes_processed, creation_time,
         t.project_id, t.dataset_id, t.table_id AS table_name
  FROM (SELECT *, unnest(referenced_tables) AS t FROM u WHERE job_type = 'QUERY')
  WHERE t IS NOT NULL
), cur AS (
  SELECT DISTINCT project_id, dataset_id, table_name FROM table_snapshots
  WHERE snapshot_run_id = (SELECT max(snapshot_run_id) FROM table_snapshots)
)
SELECT r.project_id, r.dataset_id, r.table_name, count(*)::BIGINT AS n_queries,
       count(DISTINCT lower(trim(user_email)))::BIGINT AS n_users,
       coalesce(sum(total_bytes_processed), 0)::BIGINT AS total_bytes,
       max(creation_time) AS last_used,
       bool_or(cur.table_name IS NOT NULL) AS in_catalog
FROM r LEFT JOIN cur USING (project_id, dataset_id, table_name)
GROUP BY r.project_id, r.dataset_id, r.table_name
