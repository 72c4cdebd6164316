WITH u AS (
  SELECT * FROM query_jobs
  QUALIFY row_number() OVER (PARTITION BY job_id ORDER BY extract_run_id DESC) = 1
), cur AS (
  SELECT DISTINCT ON (project_id, dataset_id, table_name) * FROM table_snapshots
  WHERE snapshot_run_id = (SELECT max(snapshot_run_id) FROM table_snapshots)
), r AS (
  SELECT DISTINCT job_id, total_bytes_processed, t.project_id, t.dataset_id, t.table_id AS table_name
  FROM (SELECT *, unnest(referenced_tables) AS t FROM u WHERE job_type = 'QUERY') WHERE t IS NOT NULL
), agg AS (SELECT project_id, dataset_id, table_name, count(*) AS n, sum(total_bytes_processed) AS b FROM r GROUP BY ALL)
SELECT cur.project_id, cur.dataset_id, cur.table_name, size_bytes, row_count,
       coalesce(agg.n, 0)::BIGINT AS n_queries, coalesce(agg.b, 0)::BIGINT AS bytes_read
FROM cur LEFT JOIN agg USING (project_id, dataset_id, table_name)
WHERE table_type = 'BASE TABLE' AND partition_column IS NULL AND size_bytes >= 10737418240
