WITH u AS (
  SELECT * FROM query_jobs
  QUALIFY row_number() OVER (PARTITION BY job_id ORDER BY extract_run_id DESC) = 1
), cur AS (
  SELECT DISTINCT ON (project_id, dataset_id, table_name) * FROM table_snapshots
  WHERE snapshot_run_id = (SELECT max(snapshot_run_id) FROM table_snapshots)
), asof_t AS (SELECT max(extracted_at) AS t FROM query_jobs
), lr AS (
  SELECT t.project_id, t.dataset_id, t.table_id AS table_name, max(creation_time) AS last_read
  FROM (SELECT creation_time, unnest(referenced_tables) AS t FROM u WHERE job_type = 'QUERY')
  WHERE t IS NOT NULL GROUP BY ALL
), lw AS (
  SELECT destination_table.project_id AS project_id, destination_table.dataset_id AS dataset_id,
         destination_table.table_id AS table_name, max(creation_time) AS last_write
  FROM u WHERE destination_table IS NOT NULL GROUP BY ALL
)
SELECT cur.project_id, cur.dataset_id, cur.table_name, table_type, size_bytes, last_read, last_write,
       floor((epoch_us(asof_t.t) - epoch_us(last_read)) / 86400000000)::BIGINT AS days_idle
FROM cur LEFT JOIN lr USING (project_id, dataset_id, table_name)
LEFT JOIN lw USING (project_id, dataset_id, table_name), asof_t
WHERE last_read IS NULL OR last_read < asof_t.t - INTERVAL 30 DAY
