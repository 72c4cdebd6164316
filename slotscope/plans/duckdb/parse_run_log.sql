WITH l AS (
  SELECT DISTINCT ON (log_path, line_no) log_path, line_no, regexp_replace(line, '\r$', '') AS line
  FROM run_log_lines
), m AS (
  SELECT *, regexp_extract(line, '(?s)^\[([0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2})\] \[([A-Z]+)\](?: (.*))?$',
                           ['ts', 'lvl', 'msg']) AS g FROM l
), parsed AS (
  SELECT log_path, line_no,
         nullif(regexp_extract(log_path, 'pipeline_execution_([0-9]{8}_[0-9]{6})\.log$', 1), '') AS run_id,
         try_strptime(nullif(g.ts, ''), '%Y-%m-%d %H:%M:%S') AS ts, g.lvl, g.msg, line
  FROM m
), p AS (
  SELECT log_path, line_no, run_id, ts, CASE WHEN ts IS NOT NULL THEN lvl END AS level,
         CASE WHEN ts IS NOT NULL THEN msg ELSE line END AS message
  FROM parsed
)
SELECT log_path, line_no, run_id, ts, level, message FROM p
