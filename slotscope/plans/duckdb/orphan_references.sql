WITH u AS (
  SELECT * FROM query_jobs
  QUALIFY row_number() OVER (PARTITION BY job_id ORDER BY extract_run_id DESC) = 1
), known AS (
  SELECT DISTINCT project_id || '.' || dataset_id || '.' || table_name AS name FROM table_snapshots
), r AS (
  SELECT DISTINCT job_id, creation_time, t.project_id || '.' || t.dataset_id || '.' || t.table_id AS name
  FROM (SELECT job_id, creation_time, unnest(referenced_tables) AS t FROM u) WHERE t IS NOT NULL
)
SELECT 'table' AS kind, name, count(*)::BIGINT AS n_jobs, max(creation_time) AS last_seen FROM r
WHERE name NOT IN (SELECT name FROM known) GROUP BY name
UNION ALL
SELECT 'parent', parent_job_id, count(*)::BIGINT, max(creation_time) FROM u
WHERE parent_job_id IS NOT NULL AND parent_job_id NOT IN (SELECT job_id FROM u) GROUP BY parent_job_id
