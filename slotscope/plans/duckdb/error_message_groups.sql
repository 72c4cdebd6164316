WITH u AS (
  SELECT * FROM query_jobs
  QUALIFY row_number() OVER (PARTITION BY job_id ORDER BY extract_run_id DESC) = 1
)
SELECT error_result.reason AS reason, trim(regexp_replace(error_result.message, '[0-9]+', '#', 'g')) AS template,
       count(*)::BIGINT AS n_jobs, count(DISTINCT lower(trim(user_email)))::BIGINT AS n_users,
       min(creation_time) AS first_seen, max(creation_time) AS last_seen, min(job_id) AS example_job_id
FROM u WHERE error_result IS NOT NULL GROUP BY 1, 2
