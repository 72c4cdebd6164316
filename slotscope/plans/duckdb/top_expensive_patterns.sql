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
), g AS (
  SELECT pattern_id, pattern, count(*)::BIGINT AS n_runs, coalesce(sum(total_bytes_processed), 0)::BIGINT AS total_bytes
  FROM p GROUP BY 1, 2
)
SELECT (row_number() OVER (ORDER BY total_bytes DESC, pattern_id))::INTEGER AS rank, pattern_id, pattern, n_runs,
       total_bytes, CASE WHEN (SELECT sum(total_bytes) FROM g) = 0 THEN NULL
                         ELSE total_bytes / (SELECT sum(total_bytes) FROM g) END AS share
FROM g ORDER BY total_bytes DESC, pattern_id LIMIT 20
