-- Runs, failures, users and cost per normalised query pattern.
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
SELECT pattern_id, pattern, count(*)::BIGINT AS n_runs,
       count(*) FILTER (WHERE error_result IS NOT NULL)::BIGINT AS n_failed,
       count(DISTINCT lower(trim(user_email)))::BIGINT AS n_users,
       coalesce(sum(total_bytes_processed), 0)::BIGINT AS total_bytes,
       coalesce(sum(total_slot_ms), 0)::BIGINT AS total_slot_ms,
       min(creation_time) AS first_seen, max(creation_time) AS last_seen
FROM p GROUP BY pattern_id, pattern
