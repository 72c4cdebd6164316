-- Queries up to seven days before and after each change of a table's definition.
WITH u AS (
  SELECT * FROM query_jobs
  QUALIFY row_number() OVER (PARTITION BY job_id ORDER BY extract_run_id DESC) = 1
), snapshots AS (
  SELECT * FROM table_snapshots
  QUALIFY row_number() OVER (PARTITION BY snapshot_run_id, project_id, dataset_id, table_name) = 1
), pairs AS (
  SELECT *, lag({'time': snapshot_time, 'layout': (partition_column, clustering_columns), 'rest': (ddl, table_type)}) OVER w AS old
  FROM snapshots WINDOW w AS (PARTITION BY project_id, dataset_id, table_name ORDER BY snapshot_run_id)
), changes AS (
  SELECT project_id, dataset_id, table_name, snapshot_run_id, old.time AS old_time, snapshot_time AS new_time,
         (partition_column, clustering_columns) IS DISTINCT FROM old.layout AS layout_changed
  FROM pairs WHERE old IS NOT NULL
    AND ((partition_column, clustering_columns) IS DISTINCT FROM old.layout OR (ddl, table_type) IS DISTINCT FROM old.rest)
), reads AS (
  SELECT DISTINCT ON (job_id, t) job_id, t, creation_time AS made, error_result IS NOT NULL AS failed, total_bytes_processed AS bytes
  FROM (SELECT *, unnest(referenced_tables) AS t FROM u WHERE job_type = 'QUERY')
), met AS (
  SELECT c.*, r.*, made < old_time AS early FROM changes c LEFT JOIN reads r
    ON r.t.project_id = c.project_id AND r.t.dataset_id = c.dataset_id AND r.t.table_id = c.table_name
    AND ((made >= old_time - INTERVAL 7 DAY AND made < old_time) OR (made >= new_time AND made < new_time + INTERVAL 7 DAY))
)
SELECT project_id, dataset_id, table_name, snapshot_run_id, old_time, new_time, layout_changed,
       count(job_id) FILTER (early) AS n_before, count(job_id) FILTER (NOT early) AS n_after,
       count(job_id) FILTER (early AND failed) AS failed_before, count(job_id) FILTER (NOT early AND failed) AS failed_after,
       avg(bytes) FILTER (early) AS mean_bytes_before, avg(bytes) FILTER (NOT early) AS mean_bytes_after
FROM met GROUP BY ALL
