WITH curc AS (
  SELECT DISTINCT ON (project_id, dataset_id, table_name, column_name) * FROM column_snapshots
  WHERE snapshot_run_id = (SELECT max(snapshot_run_id) FROM table_snapshots)
)
SELECT project_id, dataset_id, table_name, column_name, ordinal_position, data_type,
       is_nullable = 'YES' AS nullable, is_partitioning_column = 'YES' AS is_partition,
       clustering_ordinal_position AS clustering_position
FROM curc
