WITH u AS (
  SELECT * FROM query_jobs
  QUALIFY row_number() OVER (PARTITION BY job_id ORDER BY extract_run_id DESC) = 1
)
SELECT project_id, error_result.reason AS reason, count(*)::BIGINT AS n_failed,
       count(DISTINCT lower(trim(user_email)))::BIGINT AS n_users,
       coalesce(sum(total_slot_ms), 0)::BIGINT AS wasted_slot_ms,
       coalesce(sum(total_bytes_processed), 0)::BIGINT AS wasted_bytes,
       max(creation_time) AS last_failure
FROM u WHERE error_result IS NOT NULL GROUP BY 1, 2
