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
), rt AS (
  SELECT *, floor((epoch_us(end_time) - epoch_us(start_time)) / 1000)::BIGINT AS runtime_ms FROM p
  WHERE state = 'DONE' AND error_result IS NULL AND start_time IS NOT NULL AND end_time IS NOT NULL
), g AS (
  SELECT pattern_id, count(*)::BIGINT AS n, list_sort(list(runtime_ms)) AS v FROM rt GROUP BY 1
)
SELECT pattern_id, n, v[(n + 1) // 2] AS p50_ms, v[(9 * n + 9) // 10] AS p90_ms,
       v[(99 * n + 99) // 100] AS p99_ms, v[n] AS max_ms
FROM g
