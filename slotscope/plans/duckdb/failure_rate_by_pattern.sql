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
  SELECT pattern_id, count(*)::BIGINT AS n_runs, count(*) FILTER (WHERE error_result IS NOT NULL)::BIGINT AS n_failed
  FROM p GROUP BY 1
), rs AS (
  SELECT pattern_id, error_result.reason AS reason, count(*) AS c FROM p WHERE error_result.reason IS NOT NULL GROUP BY 1, 2
), tr AS (
  SELECT pattern_id, reason FROM rs QUALIFY row_number() OVER (PARTITION BY pattern_id ORDER BY c DESC, reason) = 1
)
SELECT g.pattern_id, n_runs, n_failed, n_failed / n_runs AS failure_rate, tr.reason AS top_reason
FROM g LEFT JOIN tr USING (pattern_id) WHERE n_runs >= 20
