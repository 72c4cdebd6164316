WITH u AS (
  SELECT * FROM query_jobs
  QUALIFY row_number() OVER (PARTITION BY job_id ORDER BY extract_run_id DESC) = 1
), d AS (
  SELECT project_id, CAST(creation_time AS DATE) AS day, coalesce(sum(total_bytes_billed), 0)::BIGINT AS b
  FROM u GROUP BY 1, 2
), r AS (SELECT project_id, min(day) AS d0, max(day) AS d1 FROM d GROUP BY 1
), f AS (
  SELECT project_id, CAST(unnest(generate_series(d0::TIMESTAMP, d1::TIMESTAMP, INTERVAL 1 DAY)) AS DATE) AS day FROM r
), x AS (
  SELECT f.project_id, f.day, coalesce(d.b, 0) AS b FROM f LEFT JOIN d USING (project_id, day)
), w AS (
  SELECT *, count(*) OVER w14 AS k, avg(b) OVER w14 AS m, stddev_pop(b) OVER w14 AS sd FROM x
  WINDOW w14 AS (PARTITION BY project_id ORDER BY day ROWS BETWEEN 14 PRECEDING AND 1 PRECEDING)
)
SELECT project_id, day, b::BIGINT AS bytes_billed, m AS baseline_mean, sd AS baseline_std, (b - m) / sd AS z
FROM w WHERE k = 14 AND sd > 0 AND b > m + 3 * sd
