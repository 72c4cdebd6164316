WITH u AS (
  SELECT * FROM query_jobs
  QUALIFY row_number() OVER (PARTITION BY job_id ORDER BY extract_run_id DESC) = 1
), n AS (
  SELECT *, trim(regexp_replace(regexp_replace(regexp_replace(lower(
           regexp_replace(regexp_replace(query, '(?s)((?:''[^'']*'')+)|--[^\n]*|/\*.*?\*/', '\1 ', 'g'),
           '(?:''[^'']*'')+ ', '?', 'g')),
         '\b\d+(?:\.\d+)?\b', '?', 'g'), '\([\s,]*\?[\s,?]*\)', '(?)', 'g'), '\s+', ' ', 'g')) AS pattern
  FROM u WHERE job_type = 'QUERY'
), p AS (
  SELECT *, md5(pattern) AS pattern_id FROM n WHERE pattern IS NOT NULL AND pattern <> ''
), cur AS (
  SELECT DISTINCT ON (project_id, dataset_id, table_name) * FROM table_snapshots
  WHERE snapshot_run_id = (SELECT max(snapshot_run_id) FROM table_snapshots)
), curc AS (
  SELECT DISTINCT ON (project_id, dataset_id, table_name, column_name) * FROM column_snapshots
  WHERE snapshot_run_id = (SELECT max(snapshot_run_id) FROM table_snapshots)
), jt AS (
  SELECT DISTINCT job_id, user_email, total_bytes_processed, pattern,
         t.project_id, t.dataset_id, t.table_id AS table_name
  FROM (SELECT *, unnest(referenced_tables) AS t FROM p) WHERE t IS NOT NULL
), ct AS (SELECT jt.* FROM jt JOIN cur USING (project_id, dataset_id, table_name)
), nt AS (SELECT project_id, dataset_id, table_name, count(*) AS n FROM ct GROUP BY ALL
), tok AS (
  SELECT DISTINCT project_id, dataset_id, table_name, unnest(regexp_extract_all(pattern, '([A-Za-z0-9_]+)', 1)) AS tok FROM ct
), star AS (
  SELECT DISTINCT project_id, dataset_id, table_name FROM ct WHERE contains(pattern, 'select *') OR contains(pattern, '.*')
)
SELECT c.project_id, c.dataset_id, c.table_name, c.column_name, c.data_type, c.ordinal_position,
       nt.n::BIGINT AS n_table_queries
FROM curc c JOIN nt USING (project_id, dataset_id, table_name)
WHERE NOT EXISTS (SELECT 1 FROM star s WHERE s.project_id = c.project_id AND s.dataset_id = c.dataset_id
                    AND s.table_name = c.table_name)
  AND NOT EXISTS (SELECT 1 FROM tok WHERE tok.project_id = c.project_id AND tok.dataset_id = c.dataset_id
                    AND tok.table_name = c.table_name AND tok.tok = lower(c.column_name))
