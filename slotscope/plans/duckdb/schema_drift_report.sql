WITH c AS (
  SELECT DISTINCT ON (snapshot_run_id, project_id, dataset_id, table_name, column_name)
         snapshot_run_id, project_id, dataset_id, table_name, column_name, data_type FROM column_snapshots
), r AS (SELECT DISTINCT snapshot_run_id, project_id, dataset_id, table_name FROM c
), pp AS (
  SELECT * FROM (SELECT *, lag(snapshot_run_id) OVER (PARTITION BY project_id, dataset_id, table_name
                                                       ORDER BY snapshot_run_id) AS prev FROM r)
  WHERE prev IS NOT NULL
), nw AS (
  SELECT pp.project_id, pp.dataset_id, pp.table_name, pp.snapshot_run_id, pp.prev, c.column_name, c.data_type
  FROM pp JOIN c USING (snapshot_run_id, project_id, dataset_id, table_name)
), ol AS (
  SELECT pp.project_id, pp.dataset_id, pp.table_name, pp.snapshot_run_id, pp.prev, c.column_name, c.data_type
  FROM pp JOIN c ON c.snapshot_run_id = pp.prev AND c.project_id = pp.project_id
                AND c.dataset_id = pp.dataset_id AND c.table_name = pp.table_name
)
SELECT coalesce(nw.project_id, ol.project_id) AS project_id, coalesce(nw.dataset_id, ol.dataset_id) AS dataset_id,
       coalesce(nw.table_name, ol.table_name) AS table_name, coalesce(nw.column_name, ol.column_name) AS column_name,
       coalesce(nw.snapshot_run_id, ol.snapshot_run_id) AS snapshot_run_id,
       CASE WHEN ol.column_name IS NULL THEN 'added' WHEN nw.column_name IS NULL THEN 'dropped'
            ELSE 'type_changed' END AS change,
       ol.data_type AS old_type, nw.data_type AS new_type, coalesce(nw.prev, ol.prev) AS previous_run_id
FROM nw FULL OUTER JOIN ol ON nw.project_id = ol.project_id AND nw.dataset_id = ol.dataset_id
  AND nw.table_name = ol.table_name AND nw.snapshot_run_id = ol.snapshot_run_id AND nw.column_name = ol.column_name
WHERE ol.column_name IS NULL OR nw.column_name IS NULL OR ol.data_type IS DISTINCT FROM nw.data_type
