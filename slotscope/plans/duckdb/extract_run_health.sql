WITH r AS (
  SELECT run_id, status, (epoch_us(window_end) - epoch_us(window_start)) / 3600000000.0 AS wh,
         floor((epoch_us(finished_at) - epoch_us(started_at)) / 1000000)::BIGINT AS ds
  FROM extract_runs WHERE module = 'logs'
), l AS (
  SELECT extract_run_id AS run_id, count(*) AS n_rows, count(DISTINCT job_id) AS n_jobs FROM query_jobs GROUP BY 1
)
SELECT coalesce(r.run_id, l.run_id) AS run_id, r.run_id IS NOT NULL AS listed, r.status, r.wh AS window_hours,
       r.ds AS duration_s, coalesce(l.n_rows, 0)::BIGINT AS n_rows, coalesce(l.n_jobs, 0)::BIGINT AS n_jobs,
       (coalesce(r.status = 'FAILED', false) AND coalesce(l.n_rows, 0) > 0) OR r.run_id IS NULL AS suspect
FROM r FULL OUTER JOIN l ON r.run_id = l.run_id
