-- Load of every reservation in every minute, idle ones included.
WITH u AS (
  SELECT * FROM query_jobs
  QUALIFY row_number() OVER (PARTITION BY job_id ORDER BY extract_run_id DESC) = 1
), timed AS (
  SELECT job_id, parent_job_id, reservation_id, total_slot_ms AS ms, epoch_us(start_time) AS s, epoch_us(end_time) AS e
  FROM u WHERE start_time IS NOT NULL AND end_time IS NOT NULL AND total_slot_ms IS NOT NULL AND end_time >= start_time
), used AS (
  SELECT * FROM timed t
  WHERE NOT EXISTS (SELECT 1 FROM timed p WHERE p.job_id = t.parent_job_id AND p.job_id <> t.job_id)
), minutes AS (
  SELECT unnest(range(min(s) // 60000000, max(e) // 60000000 + 1)) AS m FROM used
), parts AS (
  SELECT reservation_id, ms, s, e, unnest(range(s // 60000000, e // 60000000 + 1)) AS m FROM used
), loads AS (
  SELECT reservation_id, m, sum(CASE WHEN s = e THEN ms / 60000.0 ELSE
    ms / 60000.0 * (least(e, (m + 1) * 60000000) - greatest(s, m * 60000000)) / (e - s) END) AS load
  FROM parts GROUP BY ALL
), every AS (
  SELECT r.reservation_id, coalesce(l.load, 0) AS load
  FROM (SELECT DISTINCT reservation_id FROM used) r CROSS JOIN minutes
  LEFT JOIN loads l ON l.m = minutes.m AND l.reservation_id IS NOT DISTINCT FROM r.reservation_id
)
SELECT reservation_id, count(*)::BIGINT AS n_minutes, avg(load) AS mean_slots,
       quantile_disc(load, 0.5) AS p50_slots, quantile_disc(load, 0.9) AS p90_slots, quantile_disc(load, 0.99) AS p99_slots,
       max(load) AS max_slots
FROM every GROUP BY 1
