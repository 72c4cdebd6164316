-- QUERY jobs reading each current catalog table; tables never read count zero.
WITH reads AS (
  SELECT DISTINCT job_id, r.project_id, r.dataset_id, r.table_id AS table_name
  FROM unified_jobs LATERAL VIEW explode(referenced_tables) x AS r
  WHERE job_type = 'QUERY' AND r IS NOT NULL
), tables AS (SELECT DISTINCT project_id, dataset_id, table_name, row_count FROM unified_catalog)
SELECT t.project_id, t.dataset_id, t.table_name, t.row_count, count(reads.job_id) AS n_queries
FROM tables t LEFT JOIN reads USING (project_id, dataset_id, table_name)
GROUP BY t.project_id, t.dataset_id, t.table_name, t.row_count
