-- Ranked repeated_query, unused_table and filter_column recommendations (min_share 0.01).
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
  SELECT * FROM n WHERE pattern IS NOT NULL AND pattern <> ''
), pats AS (
  SELECT pattern, count(*) AS n_runs, coalesce(sum(total_bytes_processed), 0)::BIGINT AS total_bytes
  FROM p GROUP BY pattern
), used AS (
  SELECT DISTINCT t.project_id, t.dataset_id, t.table_id AS table_name
  FROM (SELECT unnest(referenced_tables) AS t FROM u WHERE job_type = 'QUERY') WHERE t IS NOT NULL
), cur AS (
  SELECT DISTINCT ON (project_id, dataset_id, table_name) * FROM table_snapshots
  WHERE snapshot_run_id = (SELECT max(snapshot_run_id) FROM table_snapshots)
), jt AS (
  SELECT DISTINCT job_id, total_bytes_processed, pattern,
         t.project_id, t.dataset_id, t.table_id AS table_name
  FROM (SELECT *, unnest(referenced_tables) AS t FROM p) WHERE t IS NOT NULL
), ids AS (
  SELECT DISTINCT pattern, unnest(regexp_extract_all(pattern,
    '([a-z_][a-z0-9_]*)(?: ?(?:<=|>=|<>|!=|=|<|>)| (?:not )?(?:in|like|between)) ?\(?\?', 1)) AS ident
  FROM (SELECT DISTINCT pattern FROM p)
), cols AS (
  SELECT DISTINCT project_id, dataset_id, table_name, column_name FROM column_snapshots
  WHERE snapshot_run_id = (SELECT max(snapshot_run_id) FROM table_snapshots)
), fcu AS (
  SELECT c.project_id, c.dataset_id, c.table_name, c.column_name,
         coalesce(sum(jt.total_bytes_processed), 0)::BIGINT AS total_bytes
  FROM jt JOIN ids USING (pattern)
  JOIN cols c ON c.project_id = jt.project_id AND c.dataset_id = jt.dataset_id
             AND c.table_name = jt.table_name AND lower(c.column_name) = ids.ident
  GROUP BY ALL
), rows AS (
  SELECT 'repeated_query' AS rule, pattern AS subject, total_bytes AS impact FROM pats
  WHERE n_runs >= 0.01 * (SELECT sum(n_runs) FROM pats)
  UNION ALL
  SELECT 'unused_table', project_id || '.' || dataset_id || '.' || table_name, row_count
  FROM cur WHERE NOT EXISTS (SELECT 1 FROM used WHERE used.project_id = cur.project_id
    AND used.dataset_id = cur.dataset_id AND used.table_name = cur.table_name)
  UNION ALL
  SELECT 'filter_column', project_id || '.' || dataset_id || '.' || table_name || '.' || column_name,
         total_bytes
  FROM fcu QUALIFY row_number() OVER (PARTITION BY project_id, dataset_id, table_name
                                      ORDER BY total_bytes DESC, column_name) = 1
)
SELECT rule, subject, impact::BIGINT AS impact,
       (row_number() OVER (PARTITION BY rule ORDER BY impact DESC NULLS LAST, subject))::INTEGER AS rule_rank
FROM rows
