WITH u AS (
  SELECT * FROM query_jobs
  QUALIFY row_number() OVER (PARTITION BY job_id ORDER BY extract_run_id DESC) = 1
), j AS (
  SELECT project_id, epoch_us(start_time) AS s, epoch_us(end_time) AS e FROM u
  WHERE start_time IS NOT NULL AND end_time IS NOT NULL AND end_time > start_time
), days AS (
  SELECT DISTINCT project_id, unnest(generate_series(s // 86400000000, (e - 1) // 86400000000)) AS d FROM j
), ev AS (
  SELECT project_id, t, sum(dl) AS dl FROM (SELECT project_id, s AS t, 1 AS dl FROM j
                                           UNION ALL SELECT project_id, e, -1 FROM j) GROUP BY 1, 2
), c AS (
  SELECT project_id, t, sum(dl) OVER (PARTITION BY project_id ORDER BY t ROWS UNBOUNDED PRECEDING) AS conc FROM ev
), cand AS (
  SELECT days.project_id, days.d, days.d * 86400000000 AS t,
         coalesce((SELECT c.conc FROM c WHERE c.project_id = days.project_id AND c.t <= days.d * 86400000000
                   ORDER BY c.t DESC LIMIT 1), 0) AS conc
  FROM days
  UNION ALL
  SELECT c.project_id, c.t // 86400000000, c.t, c.conc FROM c
), pk AS (SELECT project_id, d, max(conc) AS peak FROM cand JOIN days USING (project_id, d) GROUP BY 1, 2)
SELECT pk.project_id, CAST(make_timestamp(pk.d * 86400000000) AS DATE) AS day, pk.peak::BIGINT AS peak,
       make_timestamp(min(cand.t)) AS peak_at,
       (SELECT count(*) FROM u WHERE u.project_id = pk.project_id AND epoch_us(u.start_time) // 86400000000 = pk.d)::BIGINT AS n_started
FROM pk JOIN cand ON cand.project_id = pk.project_id AND cand.d = pk.d AND cand.conc = pk.peak
GROUP BY pk.project_id, pk.d, pk.peak
