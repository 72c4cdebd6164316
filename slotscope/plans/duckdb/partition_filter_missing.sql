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
), jt AS (
  SELECT DISTINCT job_id, user_email, total_bytes_processed, pattern,
         t.project_id, t.dataset_id, t.table_id AS table_name
  FROM (SELECT *, unnest(referenced_tables) AS t FROM p) WHERE t IS NOT NULL
)
SELECT jt.project_id, jt.dataset_id, jt.table_name, cur.partition_column, count(*)::BIGINT AS n_queries,
       count(DISTINCT lower(trim(jt.user_email)))::BIGINT AS n_users,
       sum(jt.total_bytes_processed)::BIGINT AS total_bytes
FROM jt JOIN cur USING (project_id, dataset_id, table_name)
WHERE cur.partition_column IS NOT NULL
  AND NOT list_contains(regexp_extract_all(jt.pattern, '([a-z_][a-z0-9_]*)(?: ?(?:<=|>=|<>|!=|=|<|>)| (?:not )?(?:in|like|between)) ?\(?\?', 1), lower(cur.partition_column))
GROUP BY 1, 2, 3, 4
