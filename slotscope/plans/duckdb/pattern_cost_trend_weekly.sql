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
), w AS (
  SELECT pattern_id, CAST(date_trunc('week', creation_time) AS DATE) AS week_start, count(*)::BIGINT AS n_runs,
         coalesce(sum(total_bytes_processed), 0)::BIGINT AS total_bytes,
         coalesce(sum(total_slot_ms), 0)::BIGINT AS total_slot_ms
  FROM p GROUP BY 1, 2
), f AS (SELECT min(week_start) AS first_week FROM w)
SELECT w.*,
       CASE WHEN w.week_start > first_week THEN w.total_bytes - coalesce(b.total_bytes, 0) END AS bytes_change,
       CASE WHEN w.week_start > first_week THEN w.total_slot_ms - coalesce(b.total_slot_ms, 0) END AS slot_ms_change
FROM f, w LEFT JOIN w AS b ON b.pattern_id = w.pattern_id AND b.week_start = w.week_start - 7
