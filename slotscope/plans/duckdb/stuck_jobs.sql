WITH u AS (
  SELECT * FROM query_jobs
  QUALIFY row_number() OVER (PARTITION BY job_id ORDER BY extract_run_id DESC) = 1
)
SELECT job_id, state, lower(trim(user_email)) AS "user", project_id, statement_type, creation_time,
       extracted_at AS last_seen, (epoch_us(extracted_at) - epoch_us(creation_time)) / 3600000000.0 AS age_hours
FROM u WHERE state <> 'DONE'
