WITH u AS (
  SELECT * FROM query_jobs
  QUALIFY row_number() OVER (PARTITION BY job_id ORDER BY extract_run_id DESC) = 1
)
SELECT reservation_id, CAST(creation_time AS DATE) AS day, count(*)::BIGINT AS n_jobs,
       count(DISTINCT lower(trim(user_email)))::BIGINT AS n_users,
       sum(total_slot_ms)::BIGINT AS slot_ms, sum(total_slot_ms) / 86400000.0 AS avg_slots,
       count(*) FILTER (WHERE priority = 'BATCH')::BIGINT AS n_batch
FROM u GROUP BY 1, 2
