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
), f AS (SELECT pattern_id, CAST(min(creation_time) AS DATE) AS d FROM p GROUP BY 1)
SELECT f.d AS day, count(DISTINCT f.pattern_id)::BIGINT AS n_new_patterns, count(*)::BIGINT AS n_runs_of_new,
       sum(total_bytes_processed)::BIGINT AS new_bytes
FROM f JOIN p ON p.pattern_id = f.pattern_id AND CAST(p.creation_time AS DATE) = f.d GROUP BY f.d
