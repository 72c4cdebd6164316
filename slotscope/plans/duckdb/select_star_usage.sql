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
)
SELECT pattern_id, pattern, count(*)::BIGINT AS n_runs, sum(total_bytes_processed)::BIGINT AS total_bytes,
       (SELECT count(DISTINCT t.project_id || '.' || t.dataset_id || '.' || t.table_id)
          FROM (SELECT unnest(referenced_tables) AS t FROM p p2 WHERE p2.pattern_id = p.pattern_id))::BIGINT AS n_tables
FROM p WHERE contains(pattern, 'select *') GROUP BY pattern_id, pattern
