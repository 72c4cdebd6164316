SELECT DISTINCT q.job_id, q.extract_run_id, q.creation_time, q.state, r.window_start, r.window_end,
       CASE WHEN r.window_start IS NOT NULL AND q.creation_time < r.window_start THEN 'before_window'
            ELSE 'after_window' END AS position,
       (epoch_us(q.extracted_at) - epoch_us(q.creation_time)) / 3600000000.0 AS delay_hours
FROM query_jobs q JOIN (SELECT * FROM extract_runs WHERE module = 'logs') r ON r.run_id = q.extract_run_id
WHERE (r.window_start IS NOT NULL AND q.creation_time < r.window_start)
   OR (r.window_end IS NOT NULL AND q.creation_time >= r.window_end)
