-- The first time at which each run's log stopped for over an hour without a result.
WITH l AS (
  SELECT log_path, line_no, any_value(regexp_replace(line, '\r$', '')) AS line FROM run_log_lines GROUP BY 1, 2
), p AS (
  SELECT log_path, regexp_extract(log_path, 'pipeline_execution_([0-9]{8}_[0-9]{6})\.log$', 1) AS run_id,
         try_strptime(regexp_extract(line, '^\[([0-9-]{10} [0-9:]{8})\] \[[A-Z]+\]( |$)', 1), '%Y-%m-%d %H:%M:%S') AS ts,
         regexp_extract(line, '^\[[^\]]*\] \[[A-Z]+\] (.*)$', 1, 's') AS message
  FROM l
), t AS (
  SELECT log_path, run_id, ts, max(TRY_CAST(regexp_extract(message, '^STEP ([0-9]+) of 7: ', 1) AS INT)) AS step,
         bool_or(starts_with(message, 'Status: SUCCESS') OR starts_with(message, 'Status: FAILURE')) AS result
  FROM p WHERE ts IS NOT NULL GROUP BY ALL
), w AS (
  SELECT *, lead(ts) OVER o AS next, max(step) OVER o AS last_step, bool_or(result) OVER o AS ended,
         max(ts) OVER () AS newest
  FROM t WINDOW o AS (PARTITION BY log_path ORDER BY ts)
)
SELECT log_path, nullif(run_id, '') AS run_id, ts AS silent_since, last_step FROM w
WHERE NOT ended AND newest > ts + INTERVAL 1 HOUR AND (next IS NULL OR next > ts + INTERVAL 1 HOUR)
QUALIFY row_number() OVER (PARTITION BY log_path ORDER BY ts) = 1
