WITH ok AS (
  SELECT window_start AS ws, window_end AS we FROM extract_runs
  WHERE module = 'logs' AND status = 'SUCCESS' AND window_start IS NOT NULL AND window_end IS NOT NULL
), m AS (
  SELECT ws, max(we) OVER (ORDER BY ws, we ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reach FROM ok
), g AS (SELECT reach AS gap_start, ws AS gap_end FROM m WHERE reach IS NOT NULL AND ws > reach)
SELECT gap_start, gap_end, (epoch_us(gap_end) - epoch_us(gap_start)) / 3600000000.0 AS gap_hours,
       (SELECT count(*) FROM extract_runs f WHERE f.module = 'logs' AND f.status = 'FAILED'
          AND f.started_at BETWEEN g.gap_start AND g.gap_end)::BIGINT AS n_failed_runs
FROM g
