WITH r AS (SELECT max(snapshot_run_id) AS id FROM table_snapshots
), t AS (SELECT DISTINCT ON (project_id, dataset_id, table_name) * FROM table_snapshots WHERE snapshot_run_id = (SELECT id FROM r)
), c AS (
  SELECT project_id, dataset_id, table_name, count(DISTINCT column_name) AS n FROM column_snapshots
  WHERE snapshot_run_id = (SELECT id FROM r) GROUP BY ALL
)
SELECT project_id, dataset_id, table_name, table_type, creation_time, row_count, size_bytes, partition_column,
       clustering_columns, coalesce(c.n, 0)::BIGINT AS n_columns
FROM t LEFT JOIN c USING (project_id, dataset_id, table_name)
