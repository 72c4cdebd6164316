-- Each QUERY job's bytes and slot time split evenly over its distinct tables.
WITH u AS (
  SELECT * FROM query_jobs
  QUALIFY row_number() OVER (PARTITION BY job_id ORDER BY extract_run_id DESC) = 1
), j AS (
  SELECT job_id, total_bytes_processed, total_slot_ms,
         list_distinct(list_filter(referenced_tables, lambda t: t IS NOT NULL)) AS ts
  FROM u WHERE job_type = 'QUERY'
), e AS (
  SELECT total_bytes_processed, total_slot_ms, len(ts) AS k, unnest(ts) AS t FROM j WHERE len(ts) > 0
)
SELECT t.project_id AS project_id, t.dataset_id AS dataset_id, t.table_id AS table_name,
       count(*)::BIGINT AS n_queries, coalesce(sum(total_bytes_processed / k), 0.0) AS bytes_share,
       coalesce(sum(total_slot_ms / k), 0.0) AS slot_ms_share
FROM e GROUP BY 1, 2, 3
