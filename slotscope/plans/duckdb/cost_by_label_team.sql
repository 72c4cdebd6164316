WITH u AS (
  SELECT * FROM query_jobs
  QUALIFY row_number() OVER (PARTITION BY job_id ORDER BY extract_run_id DESC) = 1
)
SELECT lower(trim(list_filter(labels, lambda l: l.key = 'team')[1].value)) AS team,
       count(*)::BIGINT AS n_jobs, count(DISTINCT lower(trim(user_email)))::BIGINT AS n_users,
       coalesce(sum(total_bytes_billed), 0)::BIGINT AS bytes_billed,
       coalesce(sum(total_slot_ms), 0)::BIGINT AS slot_ms
FROM u GROUP BY 1
