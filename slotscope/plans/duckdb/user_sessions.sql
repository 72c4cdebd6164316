WITH u AS (
  SELECT * FROM query_jobs
  QUALIFY row_number() OVER (PARTITION BY job_id ORDER BY extract_run_id DESC) = 1
), j AS (
  SELECT lower(trim(user_email)) AS usr, creation_time, error_result, total_bytes_processed FROM u
), g AS (
  SELECT *, CASE WHEN lag(creation_time) OVER w IS NULL
                   OR epoch_us(creation_time) - epoch_us(lag(creation_time) OVER w) > 1800000000 THEN 1 ELSE 0 END AS nw
  FROM j WINDOW w AS (PARTITION BY usr ORDER BY creation_time)
), s AS (
  SELECT *, sum(nw) OVER (PARTITION BY usr ORDER BY creation_time, nw DESC ROWS UNBOUNDED PRECEDING) AS sid FROM g
)
SELECT usr AS "user", min(creation_time) AS session_start, max(creation_time) AS session_end,
       count(*)::BIGINT AS n_jobs, count(*) FILTER (WHERE error_result IS NOT NULL)::BIGINT AS n_failed,
       coalesce(sum(total_bytes_processed), 0)::BIGINT AS total_bytes
FROM s GROUP BY usr, sid
