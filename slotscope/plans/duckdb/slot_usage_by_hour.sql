WITH u AS (
  SELECT * FROM query_jobs
  QUALIFY row_number() OVER (PARTITION BY job_id ORDER BY extract_run_id DESC) = 1
), j AS (
  SELECT project_id, reservation_id, total_slot_ms AS sm, epoch_us(start_time) AS s, epoch_us(end_time) AS e FROM u
  WHERE start_time IS NOT NULL AND end_time IS NOT NULL AND total_slot_ms IS NOT NULL AND end_time >= start_time
), h AS (
  SELECT *, unnest(generate_series(s // 3600000000,
                   CASE WHEN e > s THEN (e - 1) // 3600000000 ELSE s // 3600000000 END)) AS h FROM j
), x AS (
  SELECT project_id, reservation_id, h,
         CASE WHEN e = s THEN sm::DOUBLE
              ELSE sm::DOUBLE * (least(e, (h + 1) * 3600000000) - greatest(s, h * 3600000000)) / (e - s) END AS share
  FROM h
)
SELECT project_id, reservation_id, make_timestamp(h * 3600000000) AS hour_start, sum(share) AS slot_ms,
       sum(share) / 3600000.0 AS avg_slots, count(*)::BIGINT AS n_jobs
FROM x GROUP BY 1, 2, 3 HAVING sum(share) > 0
