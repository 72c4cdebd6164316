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
), f AS (
  SELECT job_id, lower(trim(user_email)) AS usr, pattern_id, creation_time AS t FROM p WHERE error_result IS NOT NULL
), j AS (
  SELECT job_id, lower(trim(user_email)) AS usr, pattern_id, creation_time AS t,
         state = 'DONE' AND error_result IS NULL AS ok FROM p
), c AS (
  SELECT f.job_id, j.job_id AS rid, j.ok, j.t AS rt, f.t AS ft,
         row_number() OVER (PARTITION BY f.job_id ORDER BY j.t, j.job_id) AS rn
  FROM f JOIN j ON f.usr = j.usr AND f.pattern_id = j.pattern_id AND j.t > f.t
               AND j.t <= f.t + INTERVAL 15 MINUTE
)
SELECT f.job_id, c.rid IS NOT NULL AS retried, c.rid AS retry_job_id, c.ok AS retry_succeeded,
       (epoch_us(c.rt) - epoch_us(c.ft)) / 1000000.0 AS delay_s
FROM f LEFT JOIN (SELECT * FROM c WHERE rn = 1) c USING (job_id)
