-- Current tables no QUERY job read.
SELECT project_id, dataset_id, table_name, row_count FROM table_reads WHERE n_queries = 0
