-- Every raw job row: the default range is the log's whole span.
SELECT * FROM query_jobs
