WITH u AS (
  SELECT * FROM query_jobs
  QUALIFY row_number() OVER (PARTITION BY job_id ORDER BY extract_run_id DESC) = 1
), w AS (
  SELECT *, time_bucket(INTERVAL 15 MINUTE, creation_time) AS ws FROM u
), g AS (
  SELECT project_id, ws, count(*)::BIGINT AS n_jobs, count(*) FILTER (WHERE error_result IS NOT NULL)::BIGINT AS n_failed
  FROM w GROUP BY 1, 2
), r AS (
  SELECT project_id, ws, error_result.reason AS reason, count(*) AS c FROM w
  WHERE error_result.reason IS NOT NULL GROUP BY 1, 2, 3
  QUALIFY row_number() OVER (PARTITION BY project_id, ws ORDER BY c DESC, reason) = 1
)
SELECT g.project_id, g.ws AS window_start, n_jobs, n_failed, n_failed / n_jobs AS failure_rate, r.reason AS top_reason
FROM g LEFT JOIN r USING (project_id, ws) WHERE n_failed >= 5 AND n_failed / n_jobs >= 0.2
