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
), ids AS (
  SELECT DISTINCT pattern, unnest(regexp_extract_all(pattern, '([a-z_][a-z0-9_]*)(?: ?(?:<=|>=|<>|!=|=|<|>)| (?:not )?(?:in|like|between)) ?\(?\?', 1)) AS ident FROM (SELECT DISTINCT pattern FROM p)
), fcu AS (
  SELECT c.project_id, c.dataset_id, c.table_name, c.column_name, count(*)::BIGINT AS n_queries,
         sum(jt.total_bytes_processed)::BIGINT AS total_bytes
  FROM jt JOIN ids USING (pattern)
  JOIN curc c ON c.project_id = jt.project_id AND c.dataset_id = jt.dataset_id
             AND c.table_name = jt.table_name AND lower(c.column_name) = ids.ident
  GROUP BY ALL
), cand AS (
  SELECT * FROM cur WHERE table_type = 'BASE TABLE' AND size_bytes >= 1073741824
    AND (clustering_columns IS NULL OR len(clustering_columns) = 0)
)
SELECT * FROM (
  SELECT f.project_id, f.dataset_id, f.table_name, f.column_name,
         (row_number() OVER (PARTITION BY f.project_id, f.dataset_id, f.table_name
                             ORDER BY f.n_queries DESC, f.total_bytes DESC NULLS LAST, f.column_name))::INTEGER AS position,
         f.n_queries, f.total_bytes, cand.size_bytes
  FROM fcu f JOIN cand USING (project_id, dataset_id, table_name)
  WHERE cand.partition_column IS NULL OR f.column_name <> cand.partition_column
) WHERE position <= 4
