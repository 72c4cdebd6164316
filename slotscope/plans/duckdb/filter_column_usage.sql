-- Jobs and bytes per catalog column that query patterns filter on.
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
)
SELECT c.project_id, c.dataset_id, c.table_name, c.column_name,
       count(*)::BIGINT AS n_queries, coalesce(sum(jt.total_bytes_processed), 0)::BIGINT AS total_bytes
FROM jt JOIN ids USING (pattern)
JOIN cols c ON c.project_id = jt.project_id AND c.dataset_id = jt.dataset_id
           AND c.table_name = jt.table_name AND lower(c.column_name) = ids.ident
GROUP BY c.project_id, c.dataset_id, c.table_name, c.column_name
