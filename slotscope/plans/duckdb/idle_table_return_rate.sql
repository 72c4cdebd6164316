WITH u AS (
  SELECT * FROM query_jobs
  QUALIFY row_number() OVER (PARTITION BY job_id ORDER BY extract_run_id DESC) = 1
), r AS (
  SELECT DISTINCT job_id, epoch_us(creation_time) AS read_at, t
  FROM (SELECT job_id, creation_time, unnest(referenced_tables) AS t FROM u WHERE job_type = 'QUERY') WHERE t IS NOT NULL
), s AS (
  SELECT read_at, lead(read_at) OVER (PARTITION BY t ORDER BY read_at, job_id) AS next_at FROM r
), l AS (
  SELECT (coalesce(next_at, (SELECT max(epoch_us(creation_time)) FROM u)) - read_at) // 86400000000 AS days,
         next_at IS NOT NULL AS returned FROM s
), d AS (
  SELECT unnest(range((SELECT max(days) + 1 FROM l))) AS idle_days
), c AS (
  SELECT idle_days, count(*) AS n_idle, count(*) FILTER (WHERE days = idle_days AND returned) AS n_returned
  FROM d JOIN l ON days >= idle_days GROUP BY 1
)
SELECT idle_days::INT AS idle_days, n_idle, n_returned,
       1 - product(1 - n_returned / n_idle) OVER (ORDER BY idle_days DESC) AS return_rate
FROM c
