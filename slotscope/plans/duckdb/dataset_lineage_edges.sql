-- Table lineage edges rolled up to project.dataset.
WITH u AS (
  SELECT * FROM query_jobs
  QUALIFY row_number() OVER (PARTITION BY job_id ORDER BY extract_run_id DESC) = 1
), w AS (
  SELECT DISTINCT job_id, creation_time,
         destination_table.project_id || '.' || destination_table.dataset_id || '.' || destination_table.table_id AS target,
         t.project_id || '.' || t.dataset_id || '.' || t.table_id AS source
  FROM (SELECT *, unnest(referenced_tables) AS t FROM u
        WHERE state = 'DONE' AND error_result IS NULL AND destination_table IS NOT NULL
          AND NOT starts_with(destination_table.dataset_id, '_'))
  WHERE t IS NOT NULL
), e AS (
  SELECT source, target, count(*) AS n_jobs, min(creation_time) AS first_job, max(creation_time) AS last_job
  FROM w WHERE source <> target GROUP BY 1, 2
)
SELECT regexp_extract(source, '^([^.]*\.[^.]*)\.', 1) AS source_dataset,
       regexp_extract(target, '^([^.]*\.[^.]*)\.', 1) AS target_dataset,
       count(*)::BIGINT AS n_table_edges, sum(n_jobs)::BIGINT AS n_jobs,
       min(first_job) AS first_job, max(last_job) AS last_job
FROM e GROUP BY 1, 2
