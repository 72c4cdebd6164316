-- Lineage edges from successful jobs writing a named (non-anonymous) table.
WITH u AS (
  SELECT * FROM query_jobs
  QUALIFY row_number() OVER (PARTITION BY job_id ORDER BY extract_run_id DESC) = 1
), w AS (
  SELECT DISTINCT job_id, creation_time, user_email,
         destination_table.project_id || '.' || destination_table.dataset_id || '.' || destination_table.table_id AS target,
         t.project_id || '.' || t.dataset_id || '.' || t.table_id AS source
  FROM (SELECT *, unnest(referenced_tables) AS t FROM u
        WHERE state = 'DONE' AND error_result IS NULL AND destination_table IS NOT NULL
          AND NOT starts_with(destination_table.dataset_id, '_'))
  WHERE t IS NOT NULL
)
SELECT source, target, count(*)::BIGINT AS n_jobs, min(creation_time) AS first_job, max(creation_time) AS last_job,
       count(DISTINCT lower(trim(user_email)))::BIGINT AS n_users
FROM w WHERE source <> target GROUP BY 1, 2
