WITH u AS (
  SELECT * FROM query_jobs
  QUALIFY row_number() OVER (PARTITION BY job_id ORDER BY extract_run_id DESC) = 1
), ud AS (
  SELECT lower(trim(user_email)) AS usr, CAST(creation_time AS DATE) AS day, count(*) AS n FROM u GROUP BY 1, 2
), fd AS (SELECT usr, min(day) AS first_day FROM ud GROUP BY 1)
SELECT day, count(*)::BIGINT AS n_users, count(*) FILTER (WHERE day = first_day)::BIGINT AS n_new_users,
       sum(n)::BIGINT AS n_jobs
FROM ud JOIN fd USING (usr) GROUP BY day
