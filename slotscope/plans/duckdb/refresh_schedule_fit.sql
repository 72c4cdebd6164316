WITH u AS (
  SELECT * FROM query_jobs
  QUALIFY row_number() OVER (PARTITION BY job_id ORDER BY extract_run_id DESC) = 1
), ok AS (
  SELECT *, destination_table AS d FROM u
  WHERE state = 'DONE' AND error_result IS NULL AND start_time IS NOT NULL AND end_time IS NOT NULL
), f0 AS (
  SELECT job_id, parent_job_id, end_time, total_bytes_processed, total_slot_ms, d AS t FROM ok
  WHERE d.project_id IS NOT NULL AND d.dataset_id IS NOT NULL AND d.table_id IS NOT NULL AND d.dataset_id NOT LIKE '\_%' ESCAPE '\'
), f AS (
  SELECT *, lead(job_id) OVER (PARTITION BY t ORDER BY end_time, job_id) IS NOT NULL AS followed FROM f0
  WHERE NOT EXISTS (SELECT 1 FROM f0 p WHERE p.job_id = f0.parent_job_id AND p.t = f0.t AND p.job_id <> f0.job_id)
), r0 AS (
  SELECT DISTINCT job_id, parent_job_id, start_time, t
  FROM (SELECT job_id, parent_job_id, start_time, d, unnest(referenced_tables) AS t FROM ok)
  WHERE t IS NOT NULL AND t IS DISTINCT FROM d
), r AS (
  SELECT * FROM r0
  WHERE NOT EXISTS (SELECT 1 FROM r0 p WHERE p.job_id = r0.parent_job_id AND p.t = r0.t AND p.job_id <> r0.job_id)
), x AS (
  SELECT r.job_id, r.t, max(struct_pack(e := f.end_time, j := f.job_id)) AS m, any_value(r.start_time) AS s
  FROM r JOIN f ON f.t = r.t AND f.end_time <= r.start_time GROUP BY ALL
), a AS (
  SELECT t, count(*) AS n_reads, median((epoch_us(s) - epoch_us(m.e)) / 1e6) AS median_age_s FROM x GROUP BY t
), c AS (
  SELECT t, followed AND job_id NOT IN (SELECT m.j FROM x) AS unread, total_bytes_processed AS b, total_slot_ms AS ms FROM f
)
SELECT c.t.project_id AS project_id, c.t.dataset_id AS dataset_id, c.t.table_id AS table_name, count(*) AS n_refreshes,
       count(*) FILTER (WHERE unread) AS n_unread, coalesce(sum(b) FILTER (WHERE unread), 0)::BIGINT AS unread_bytes,
       coalesce(sum(ms) FILTER (WHERE unread), 0)::BIGINT AS unread_slot_ms,
       coalesce(any_value(n_reads), 0) AS n_reads, any_value(median_age_s) AS median_age_s
FROM c LEFT JOIN a ON a.t = c.t GROUP BY c.t
