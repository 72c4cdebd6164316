WITH pr AS (
  SELECT extract_run_id, count(*)::BIGINT AS n_rows, count(DISTINCT job_id)::BIGINT AS n_jobs FROM query_jobs GROUP BY 1
), d AS (SELECT DISTINCT ON (job_id, extract_run_id) job_id, extract_run_id, state FROM query_jobs
), l AS (
  SELECT *, lag(state) OVER w AS ps, lag(extract_run_id) OVER w AS prun FROM d
  WINDOW w AS (PARTITION BY job_id ORDER BY extract_run_id)
), a AS (
  SELECT extract_run_id, count(*) FILTER (WHERE prun IS NOT NULL) AS nr,
         count(*) FILTER (WHERE prun IS NOT NULL AND state IS DISTINCT FROM ps) AS nc FROM l GROUP BY 1
)
SELECT pr.extract_run_id, n_rows, n_jobs, n_rows - n_jobs AS n_copies,
       coalesce(nr, 0)::BIGINT AS n_redelivered, coalesce(nc, 0)::BIGINT AS n_state_changed
FROM pr LEFT JOIN a USING (extract_run_id)
