WITH cur AS (
  SELECT DISTINCT ON (project_id, dataset_id, table_name) * FROM table_snapshots
  WHERE snapshot_run_id = (SELECT max(snapshot_run_id) FROM table_snapshots)
), nc AS (
  SELECT project_id, dataset_id, table_name, count(DISTINCT column_name) AS n FROM column_snapshots
  WHERE snapshot_run_id = (SELECT max(snapshot_run_id) FROM table_snapshots) GROUP BY ALL
)
SELECT project_id, dataset_id, table_name, table_type, row_count, size_bytes, partition_column,
       clustering_columns, coalesce(nc.n, 0)::BIGINT AS n_columns
FROM cur LEFT JOIN nc USING (project_id, dataset_id, table_name)
