WITH u AS (
  SELECT * FROM query_jobs
  QUALIFY row_number() OVER (PARTITION BY job_id ORDER BY extract_run_id DESC) = 1
), w AS (
  SELECT project_id, priority, floor((epoch_us(start_time) - epoch_us(creation_time)) / 1000)::BIGINT AS wait_ms
  FROM u WHERE start_time IS NOT NULL
), g AS (
  SELECT project_id, priority, count(*)::BIGINT AS n, avg(wait_ms) AS mean_wait_ms,
         list_sort(list(wait_ms)) AS v, max(wait_ms) AS max_wait_ms,
         count(*) FILTER (WHERE wait_ms > 60000)::BIGINT AS n_over_60s
  FROM w GROUP BY 1, 2
)
SELECT project_id, priority, n, mean_wait_ms, v[(95 * n + 99) // 100] AS p95_wait_ms, max_wait_ms, n_over_60s FROM g
