WITH s AS (
  SELECT DISTINCT ON (project_id, dataset_id, table_name, snapshot_run_id) * FROM table_snapshots
)
SELECT project_id, dataset_id, table_name, snapshot_run_id, snapshot_time, row_count, size_bytes,
       row_count - lag(row_count) OVER w AS row_delta, size_bytes - lag(size_bytes) OVER w AS size_delta,
       (epoch_us(snapshot_time) - epoch_us(lag(snapshot_time) OVER w)) / 86400000000.0 AS days_since_previous
FROM s WINDOW w AS (PARTITION BY project_id, dataset_id, table_name ORDER BY snapshot_time, snapshot_run_id)
