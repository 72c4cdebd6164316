WITH runs AS (
  SELECT snapshot_run_id FROM table_snapshots UNION SELECT snapshot_run_id FROM column_snapshots
), tr AS (
  SELECT snapshot_run_id, count(*) AS nrows,
         count(DISTINCT project_id || chr(0) || dataset_id || chr(0) || table_name) AS n_tables
  FROM table_snapshots GROUP BY 1
), tk AS (SELECT DISTINCT snapshot_run_id, project_id, dataset_id, table_name FROM table_snapshots
), ck AS (SELECT DISTINCT snapshot_run_id, project_id, dataset_id, table_name, column_name FROM column_snapshots
), pt AS (
  SELECT snapshot_run_id, project_id, dataset_id, table_name, count(DISTINCT column_name) AS nc,
         count(DISTINCT ordinal_position) AS np, min(ordinal_position) AS mn, max(ordinal_position) AS mx
  FROM column_snapshots GROUP BY ALL
), cs AS (
  SELECT ck.snapshot_run_id, count(*) AS n_columns, count(*) FILTER (WHERE tk.table_name IS NULL) AS ncwt
  FROM ck LEFT JOIN tk USING (snapshot_run_id, project_id, dataset_id, table_name) GROUP BY 1
), bad AS (SELECT snapshot_run_id, count(*) AS nb FROM pt WHERE NOT (np = nc AND mn = 1 AND mx = nc) GROUP BY 1
), wo AS (
  SELECT tk.snapshot_run_id, count(*) AS nw FROM tk
  LEFT JOIN pt USING (snapshot_run_id, project_id, dataset_id, table_name) WHERE pt.nc IS NULL GROUP BY 1
)
SELECT runs.snapshot_run_id, coalesce(n_tables, 0)::BIGINT AS n_tables,
       (coalesce(nrows, 0) - coalesce(n_tables, 0))::BIGINT AS n_table_copies,
       coalesce(n_columns, 0)::BIGINT AS n_columns, coalesce(nw, 0)::BIGINT AS n_tables_without_columns,
       coalesce(ncwt, 0)::BIGINT AS n_columns_without_table, coalesce(nb, 0)::BIGINT AS n_bad_positions
FROM runs LEFT JOIN tr USING (snapshot_run_id) LEFT JOIN cs USING (snapshot_run_id)
LEFT JOIN wo USING (snapshot_run_id) LEFT JOIN bad USING (snapshot_run_id)
