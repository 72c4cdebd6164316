-- One row per job: the row of its newest extraction run.
SELECT * EXCEPT (_rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY job_id ORDER BY extract_run_id DESC) AS _rn
  FROM staging_jobs
) WHERE _rn = 1
