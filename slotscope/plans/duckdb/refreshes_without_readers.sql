-- Cost of refreshed tables and their distance to a table that somebody reads.
WITH RECURSIVE u AS (
  SELECT * FROM query_jobs
  QUALIFY row_number() OVER (PARTITION BY job_id ORDER BY extract_run_id DESC) = 1
), ok AS (
  SELECT *, coalesce(NOT starts_with(destination_table.dataset_id, '_'), false) AS writes FROM u
  WHERE state = 'DONE' AND error_result IS NULL
), refreshes AS (
  SELECT *, destination_table AS t FROM ok WHERE writes
), edges AS (
  SELECT DISTINCT source, t AS target FROM (SELECT t, unnest(referenced_tables) AS source FROM refreshes)
  WHERE source IS NOT NULL AND source IS DISTINCT FROM t
), hops AS (
  SELECT DISTINCT t, 0 AS n FROM (SELECT unnest(referenced_tables) AS t FROM ok WHERE NOT writes) WHERE t IS NOT NULL
  UNION
  SELECT e.source, h.n + 1 FROM hops h JOIN edges e ON e.target = h.t WHERE h.n < 60
), nearest AS (
  SELECT t, min(n) AS n FROM hops GROUP BY 1
), cost AS (
  SELECT t, count(*) AS n_refreshes, coalesce(sum(total_bytes_processed), 0) AS total_bytes,
         coalesce(sum(total_slot_ms), 0) AS total_slot_ms
  FROM refreshes r
  WHERE NOT EXISTS (SELECT 1 FROM refreshes p WHERE p.job_id = r.parent_job_id AND p.job_id <> r.job_id AND p.t = r.t)
  GROUP BY 1
)
SELECT l.t.project_id AS project_id, l.t.dataset_id AS dataset_id, l.t.table_id AS table_name, n::INT AS hops_to_reader,
       coalesce(n_refreshes, 0)::BIGINT AS n_refreshes, coalesce(total_bytes, 0)::BIGINT AS total_bytes,
       coalesce(total_slot_ms, 0)::BIGINT AS total_slot_ms, last_refresh
FROM (SELECT t, max(creation_time) AS last_refresh FROM refreshes GROUP BY 1) l
LEFT JOIN cost c ON c.t = l.t LEFT JOIN nearest h ON h.t = l.t
