-- Tables of the latest catalog run with their columns.
WITH latest AS (SELECT max(snapshot_run_id) AS snapshot_run_id FROM staging_tables),
t AS (SELECT DISTINCT s.snapshot_run_id, project_id, dataset_id, table_name, table_type, row_count, size_bytes,
             partition_column
      FROM staging_tables s JOIN latest USING (snapshot_run_id)),
c AS (SELECT DISTINCT s.snapshot_run_id, project_id, dataset_id, table_name, column_name, ordinal_position,
             data_type, is_partitioning_column = 'YES' AS is_partition
      FROM staging_columns s JOIN latest USING (snapshot_run_id))
SELECT t.project_id, t.dataset_id, t.table_name, t.table_type, t.row_count, t.size_bytes, t.partition_column,
       c.column_name, c.ordinal_position, c.data_type, c.is_partition
FROM t LEFT JOIN c USING (snapshot_run_id, project_id, dataset_id, table_name)
