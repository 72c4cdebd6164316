WITH u AS (
  SELECT * FROM query_jobs
  QUALIFY row_number() OVER (PARTITION BY job_id ORDER BY extract_run_id DESC) = 1
), c AS (
  SELECT parent_job_id, count(*)::BIGINT AS n_children,
         count(*) FILTER (WHERE error_result IS NOT NULL)::BIGINT AS n_failed_children,
         coalesce(sum(total_bytes_processed), 0)::BIGINT AS child_bytes,
         coalesce(sum(total_slot_ms), 0)::BIGINT AS child_slot_ms,
         min(start_time) AS first_child_start, max(end_time) AS last_child_end
  FROM u WHERE parent_job_id IS NOT NULL GROUP BY 1
)
SELECT c.parent_job_id, pj.job_id IS NOT NULL AS parent_found, lower(trim(pj.user_email)) AS parent_user,
       n_children, n_failed_children, child_bytes, child_slot_ms, first_child_start, last_child_end
FROM c LEFT JOIN u pj ON pj.job_id = c.parent_job_id
