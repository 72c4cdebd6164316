-- Refreshes followed back through the last refresh that each one waited for.
WITH RECURSIVE u AS (
  SELECT * FROM query_jobs
  QUALIFY row_number() OVER (PARTITION BY job_id ORDER BY extract_run_id DESC) = 1
), done AS (
  SELECT job_id, parent_job_id, start_time AS s, end_time AS e, referenced_tables,
         destination_table.project_id || '.' || destination_table.dataset_id || '.' || destination_table.table_id AS target
  FROM u
  WHERE state = 'DONE' AND error_result IS NULL AND end_time >= start_time
    AND coalesce(NOT starts_with(destination_table.dataset_id, '_'), false)
), r AS (
  SELECT * FROM done d WHERE NOT EXISTS (SELECT 1 FROM done p WHERE p.job_id = d.parent_job_id AND p.job_id <> d.job_id)
), reads AS (
  SELECT DISTINCT job_id, s, target, t.project_id || '.' || t.dataset_id || '.' || t.table_id AS source
  FROM (SELECT *, unnest(referenced_tables) AS t FROM r)
), before AS (
  SELECT a.job_id, max_by(b.job_id, (b.e, b.job_id)) AS previous
  FROM reads a JOIN r b ON b.target = a.source AND a.source <> a.target AND b.s::DATE = a.s::DATE AND b.e < a.s
  GROUP BY 1
), steps AS (
  SELECT job_id, job_id AS place, 1 AS n, epoch_us(e) - epoch_us(s) AS run, s AS path_start FROM r
  UNION ALL
  SELECT p.job_id, b.previous, p.n + 1, p.run + epoch_us(x.e) - epoch_us(x.s), x.s
  FROM steps p JOIN before b ON b.job_id = p.place JOIN r x ON x.job_id = b.previous
), whole AS (
  SELECT * FROM steps QUALIFY row_number() OVER (PARTITION BY job_id ORDER BY n DESC) = 1
)
SELECT w.job_id, target, n::INT AS n_steps, place AS first_job_id, path_start, run::BIGINT AS run_us,
       (epoch_us(e) - epoch_us(path_start) - run)::BIGINT AS wait_us
FROM whole w JOIN r ON r.job_id = w.job_id
