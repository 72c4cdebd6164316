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
), s AS (
  SELECT log_path, max(run_id) AS run_id,
    arg_max(CASE WHEN starts_with(message, 'Status: SUCCESS') THEN 'SUCCESS' ELSE 'FAILURE' END, line_no)
      FILTER (WHERE (starts_with(message, 'Status: SUCCESS') OR starts_with(message, 'Status: FAILURE'))) AS st,
    arg_max_null(CASE WHEN regexp_matches(message, 'Pipeline failed at step (.*)$')
                      THEN trim(regexp_extract(message, 'Pipeline failed at step (.*)$', 1)) END, line_no)
      FILTER (WHERE (starts_with(message, 'Status: SUCCESS') OR starts_with(message, 'Status: FAILURE'))) AS fs,
    arg_max(regexp_extract(message, '^Step ([0-9]+) failed with exit code (-?[0-9]+)$', 2), line_no)
      FILTER (WHERE regexp_matches(message, '^Step ([0-9]+) failed with exit code (-?[0-9]+)$')) AS ec,
    min(ts) AS start_ts, max(ts) AS end_ts,
    arg_max(regexp_extract(message, '^Step ([0-9]+) completed in ([0-9]+) seconds$', 2), line_no) FILTER (WHERE regexp_matches(message, '^Step ([0-9]+) completed in ([0-9]+) seconds$') AND regexp_extract(message, '^Step ([0-9]+) completed in ([0-9]+) seconds$', 1) = '1') AS s1,
    arg_max(regexp_extract(message, '^Step ([0-9]+) completed in ([0-9]+) seconds$', 2), line_no) FILTER (WHERE regexp_matches(message, '^Step ([0-9]+) completed in ([0-9]+) seconds$') AND regexp_extract(message, '^Step ([0-9]+) completed in ([0-9]+) seconds$', 1) = '2') AS s2,
    arg_max(regexp_extract(message, '^Step ([0-9]+) completed in ([0-9]+) seconds$', 2), line_no) FILTER (WHERE regexp_matches(message, '^Step ([0-9]+) completed in ([0-9]+) seconds$') AND regexp_extract(message, '^Step ([0-9]+) completed in ([0-9]+) seconds$', 1) = '3') AS s3,
    arg_max(regexp_extract(message, '^Step ([0-9]+) completed in ([0-9]+) seconds$', 2), line_no) FILTER (WHERE regexp_matches(message, '^Step ([0-9]+) completed in ([0-9]+) seconds$') AND regexp_extract(message, '^Step ([0-9]+) completed in ([0-9]+) seconds$', 1) = '4') AS s4,
    arg_max(regexp_extract(message, '^Step ([0-9]+) completed in ([0-9]+) seconds$', 2), line_no) FILTER (WHERE regexp_matches(message, '^Step ([0-9]+) completed in ([0-9]+) seconds$') AND regexp_extract(message, '^Step ([0-9]+) completed in ([0-9]+) seconds$', 1) = '5') AS s5,
    arg_max(regexp_extract(message, '^Step ([0-9]+) completed in ([0-9]+) seconds$', 2), line_no) FILTER (WHERE regexp_matches(message, '^Step ([0-9]+) completed in ([0-9]+) seconds$') AND regexp_extract(message, '^Step ([0-9]+) completed in ([0-9]+) seconds$', 1) = '6') AS s6,
    arg_max(regexp_extract(message, '^Step ([0-9]+) completed in ([0-9]+) seconds$', 2), line_no) FILTER (WHERE regexp_matches(message, '^Step ([0-9]+) completed in ([0-9]+) seconds$') AND regexp_extract(message, '^Step ([0-9]+) completed in ([0-9]+) seconds$', 1) = '7') AS s7
  FROM p GROUP BY log_path
), runs AS (
  SELECT log_path, run_id, coalesce(st, 'INCOMPLETE') AS status,
         CASE WHEN st = 'FAILURE' THEN fs END AS failed_step, ec::INTEGER AS exit_code, start_ts, end_ts,
         floor((epoch_us(end_ts) - epoch_us(start_ts)) / 1000000)::BIGINT AS duration_s,
         s1::BIGINT AS step_1_s,
         s2::BIGINT AS step_2_s,
         s3::BIGINT AS step_3_s,
         s4::BIGINT AS step_4_s,
         s5::BIGINT AS step_5_s,
         s6::BIGINT AS step_6_s,
         s7::BIGINT AS step_7_s
  FROM s
)
SELECT nullif(regexp_extract(log_path, '([^/]+)/logs/', 1), '') AS deployment, CAST(start_ts AS DATE) AS day,
       count(*)::BIGINT AS n_runs, count(*) FILTER (WHERE status = 'SUCCESS')::BIGINT AS n_success,
       count(*) FILTER (WHERE status = 'FAILURE')::BIGINT AS n_failure,
       count(*) FILTER (WHERE status = 'INCOMPLETE')::BIGINT AS n_incomplete,
       avg(duration_s) AS mean_duration_s, max(duration_s) AS max_duration_s
FROM runs WHERE start_ts IS NOT NULL GROUP BY 1, 2
