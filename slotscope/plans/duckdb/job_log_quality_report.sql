-- Rows, nulls and empty values (strings of only white space, lists with no elements) per job-log column.
WITH c AS (SELECT count(*) AS n FROM query_jobs),
s AS (
  SELECT 'job_id' AS column_name, count(*) FILTER (WHERE job_id IS NULL) AS n_null, count(*) FILTER (WHERE regexp_matches(job_id, '^\s*$')) AS n_empty, 0 AS o FROM query_jobs
  UNION ALL SELECT 'extract_run_id', count(*) FILTER (WHERE extract_run_id IS NULL), count(*) FILTER (WHERE regexp_matches(extract_run_id, '^\s*$')), 1 FROM query_jobs
  UNION ALL SELECT 'extracted_at', count(*) FILTER (WHERE extracted_at IS NULL), NULL, 2 FROM query_jobs
  UNION ALL SELECT 'project_id', count(*) FILTER (WHERE project_id IS NULL), count(*) FILTER (WHERE regexp_matches(project_id, '^\s*$')), 3 FROM query_jobs
  UNION ALL SELECT 'user_email', count(*) FILTER (WHERE user_email IS NULL), count(*) FILTER (WHERE regexp_matches(user_email, '^\s*$')), 4 FROM query_jobs
  UNION ALL SELECT 'creation_time', count(*) FILTER (WHERE creation_time IS NULL), NULL, 5 FROM query_jobs
  UNION ALL SELECT 'start_time', count(*) FILTER (WHERE start_time IS NULL), NULL, 6 FROM query_jobs
  UNION ALL SELECT 'end_time', count(*) FILTER (WHERE end_time IS NULL), NULL, 7 FROM query_jobs
  UNION ALL SELECT 'job_type', count(*) FILTER (WHERE job_type IS NULL), count(*) FILTER (WHERE regexp_matches(job_type, '^\s*$')), 8 FROM query_jobs
  UNION ALL SELECT 'statement_type', count(*) FILTER (WHERE statement_type IS NULL), count(*) FILTER (WHERE regexp_matches(statement_type, '^\s*$')), 9 FROM query_jobs
  UNION ALL SELECT 'priority', count(*) FILTER (WHERE priority IS NULL), count(*) FILTER (WHERE regexp_matches(priority, '^\s*$')), 10 FROM query_jobs
  UNION ALL SELECT 'state', count(*) FILTER (WHERE state IS NULL), count(*) FILTER (WHERE regexp_matches(state, '^\s*$')), 11 FROM query_jobs
  UNION ALL SELECT 'error_result', count(*) FILTER (WHERE error_result IS NULL), NULL, 12 FROM query_jobs
  UNION ALL SELECT 'query', count(*) FILTER (WHERE query IS NULL), count(*) FILTER (WHERE regexp_matches(query, '^\s*$')), 13 FROM query_jobs
  UNION ALL SELECT 'total_bytes_processed', count(*) FILTER (WHERE total_bytes_processed IS NULL), NULL, 14 FROM query_jobs
  UNION ALL SELECT 'total_bytes_billed', count(*) FILTER (WHERE total_bytes_billed IS NULL), NULL, 15 FROM query_jobs
  UNION ALL SELECT 'total_slot_ms', count(*) FILTER (WHERE total_slot_ms IS NULL), NULL, 16 FROM query_jobs
  UNION ALL SELECT 'cache_hit', count(*) FILTER (WHERE cache_hit IS NULL), NULL, 17 FROM query_jobs
  UNION ALL SELECT 'reservation_id', count(*) FILTER (WHERE reservation_id IS NULL), count(*) FILTER (WHERE regexp_matches(reservation_id, '^\s*$')), 18 FROM query_jobs
  UNION ALL SELECT 'parent_job_id', count(*) FILTER (WHERE parent_job_id IS NULL), count(*) FILTER (WHERE regexp_matches(parent_job_id, '^\s*$')), 19 FROM query_jobs
  UNION ALL SELECT 'referenced_tables', count(*) FILTER (WHERE referenced_tables IS NULL), count(*) FILTER (WHERE len(referenced_tables) = 0), 20 FROM query_jobs
  UNION ALL SELECT 'destination_table', count(*) FILTER (WHERE destination_table IS NULL), NULL, 21 FROM query_jobs
  UNION ALL SELECT 'labels', count(*) FILTER (WHERE labels IS NULL), count(*) FILTER (WHERE len(labels) = 0), 22 FROM query_jobs
)
SELECT column_name, c.n::BIGINT AS n_rows, n_null::BIGINT AS n_null, n_null / c.n AS null_share, n_empty::BIGINT AS n_empty
FROM s, c ORDER BY o
