"""Declared schemas of the advisor's inputs.

Landed extracts are always read through these, never inferred, so files
whose schema drifted (a missing column, an int stored for a bigint) still
read at the declared types.
"""

from pyspark.sql.types import (ArrayType, BooleanType, IntegerType, LongType,
                               StringType, StructField, StructType,
                               TimestampType)

TABLE_REF = StructType([
    StructField("project_id", StringType()),
    StructField("dataset_id", StringType()),
    StructField("table_id", StringType()),
])

ERROR_RESULT = StructType([
    StructField("reason", StringType()),
    StructField("location", StringType()),
    StructField("message", StringType()),
])

LABEL = StructType([
    StructField("key", StringType()),
    StructField("value", StringType()),
])

# Job columns shared by the raw job log and the unified job table.
JOB_FIELDS = [
    StructField("job_id", StringType()),
    StructField("project_id", StringType()),
    StructField("user_email", StringType()),
    StructField("creation_time", TimestampType()),
    StructField("start_time", TimestampType()),
    StructField("end_time", TimestampType()),
    StructField("job_type", StringType()),
    StructField("statement_type", StringType()),
    StructField("priority", StringType()),
    StructField("state", StringType()),
    StructField("error_result", ERROR_RESULT),
    StructField("query", StringType()),
    StructField("total_bytes_processed", LongType()),
    StructField("total_bytes_billed", LongType()),
    StructField("total_slot_ms", LongType()),
    StructField("cache_hit", BooleanType()),
    StructField("reservation_id", StringType()),
    StructField("parent_job_id", StringType()),
    StructField("referenced_tables", ArrayType(TABLE_REF)),
    StructField("destination_table", TABLE_REF),
    StructField("labels", ArrayType(LABEL)),
]

JOB_COLUMNS = [f.name for f in JOB_FIELDS]
NESTED_JOB_COLUMNS = ["error_result", "referenced_tables", "destination_table", "labels"]

# The raw job log as landed by extraction runs.
QUERY_JOBS = StructType(
    [JOB_FIELDS[0],
     StructField("extract_run_id", StringType()),
     StructField("extracted_at", TimestampType())] + JOB_FIELDS[1:])

# One row per job, its newest extraction kept.
UNIFIED_JOBS = StructType(
    JOB_FIELDS + [StructField("extract_run_id", StringType()),
                  StructField("extracted_at", TimestampType())])

EXTRACT_RUNS = StructType([
    StructField("run_id", StringType()),
    StructField("module", StringType()),
    StructField("window_start", TimestampType()),
    StructField("window_end", TimestampType()),
    StructField("started_at", TimestampType()),
    StructField("finished_at", TimestampType()),
    StructField("status", StringType()),
    StructField("error_message", StringType()),
])

TABLE_SNAPSHOTS = StructType([
    StructField("snapshot_run_id", StringType()),
    StructField("snapshot_time", TimestampType()),
    StructField("project_id", StringType()),
    StructField("dataset_id", StringType()),
    StructField("table_name", StringType()),
    StructField("table_type", StringType()),
    StructField("creation_time", TimestampType()),
    StructField("row_count", LongType()),
    StructField("size_bytes", LongType()),
    StructField("partition_column", StringType()),
    StructField("clustering_columns", ArrayType(StringType())),
    StructField("ddl", StringType()),
])

COLUMN_SNAPSHOTS = StructType([
    StructField("snapshot_run_id", StringType()),
    StructField("project_id", StringType()),
    StructField("dataset_id", StringType()),
    StructField("table_name", StringType()),
    StructField("column_name", StringType()),
    StructField("ordinal_position", IntegerType()),
    StructField("data_type", StringType()),
    StructField("is_nullable", StringType()),
    StructField("is_partitioning_column", StringType()),
    StructField("clustering_ordinal_position", IntegerType()),
])

RUN_LOG_LINES = StructType([
    StructField("log_path", StringType()),
    StructField("line_no", IntegerType()),
    StructField("line", StringType()),
])

# Catalog metadata read from the datasets themselves.
SOURCE_CATALOG = StructType([
    StructField("table_name", StringType()),
    StructField("column_name", StringType()),
    StructField("ordinal_position", IntegerType()),
    StructField("data_type", StringType()),
    StructField("row_count", LongType()),
])

BY_NAME = {
    "query_jobs": QUERY_JOBS,
    "extract_runs": EXTRACT_RUNS,
    "table_snapshots": TABLE_SNAPSHOTS,
    "column_snapshots": COLUMN_SNAPSHOTS,
    "run_log_lines": RUN_LOG_LINES,
}

# A landed job-log extract: the job columns; run_id comes from the folder.
JOB_EXTRACT = StructType(JOB_FIELDS)
