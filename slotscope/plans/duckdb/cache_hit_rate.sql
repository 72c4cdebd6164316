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
SELECT pattern_id, count(*)::BIGINT AS n_eligible, count(*) FILTER (WHERE cache_hit)::BIGINT AS n_hits,
       count(*) FILTER (WHERE cache_hit) / count(*) AS hit_rate, sum(total_bytes_billed)::BIGINT AS billed_bytes
FROM p WHERE cache_hit IS NOT NULL GROUP BY 1
