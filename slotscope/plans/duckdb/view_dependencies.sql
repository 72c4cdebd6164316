WITH cur AS (
  SELECT DISTINCT ON (project_id, dataset_id, table_name) * FROM table_snapshots
  WHERE snapshot_run_id = (SELECT max(snapshot_run_id) FROM table_snapshots)
), v AS (
  SELECT DISTINCT project_id || '.' || dataset_id || '.' || table_name AS view,
         unnest(regexp_extract_all(ddl, '(?i)\b(?:from|join)\s+`([^`.]+\.[^`.]+\.[^`.]+)`', 1)) AS source
  FROM cur WHERE table_type IN ('VIEW', 'MATERIALIZED VIEW')
)
SELECT DISTINCT view, source,
       source IN (SELECT project_id || '.' || dataset_id || '.' || table_name FROM cur) AS source_in_catalog
FROM v
