-- Tables of the latest catalog run left-joined with that run's columns.
WITH l AS (SELECT max(snapshot_run_id) AS r FROM table_snapshots),
t AS (SELECT DISTINCT ON (project_id, dataset_id, table_name) *
      FROM table_snapshots WHERE snapshot_run_id = (SELECT r FROM l)),
c AS (SELECT DISTINCT ON (project_id, dataset_id, table_name, column_name) *
      FROM column_snapshots WHERE snapshot_run_id = (SELECT r FROM l))
SELECT t.project_id, t.dataset_id, t.table_name, t.table_type, t.row_count, t.size_bytes,
       t.partition_column, c.column_name, c.ordinal_position, c.data_type,
       c.is_partitioning_column = 'YES' AS is_partition
FROM t LEFT JOIN c USING (project_id, dataset_id, table_name)
