"""Unification: one row per job, and the current catalog.

A job is seen by every extraction run whose window overlapped it, first as
PENDING or RUNNING and later as DONE, and a re-landed file repeats rows. The
unified job table keeps, per job_id, the row of the greatest extract_run_id
(run ids are ``YYYYMMDD_HHMMSS`` text, so text order is time order).

The dedup is a row_number window filtered to the first row, which Spark
plans with a partial group limit before the shuffle: each map task forwards
at most one row per job, so re-deliveries are dropped map-side.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from slotscope import schemas

TABLE_KEY = ["project_id", "dataset_id", "table_name"]


def newest_per_key(df: DataFrame, keys: Sequence[str], order_col: str) -> DataFrame:
    """Keep the row with the greatest ``order_col`` for every key."""
    w = Window.partitionBy(*keys).orderBy(F.col(order_col).desc())
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def unify_jobs(jobs: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """One row per job_id: the row of its newest extraction, all columns kept
    (plus any ``extra`` columns derived from the raw rows)."""
    kept = newest_per_key(jobs, ["job_id"], "extract_run_id")
    return kept.select(*[f.name for f in schemas.UNIFIED_JOBS.fields], *extra)


def unify_stored_jobs(jobs: DataFrame) -> DataFrame:
    """:func:`unify_jobs` for a log read from Parquet files, without shuffling its texts.

    The newest rows are found from their keys and places in the files alone. Every
    32,768 rows of a file get one bitmap of those to keep, so that a bit for each row
    of the log is broadcast, and the whole rows are read where they lie. ``jobs`` must
    be the plain scan, in which every row has a place of its own.
    """
    rows = jobs.withColumns({"_file": F.xxhash64("_metadata.file_path"), "_at": F.col("_metadata.row_index") + 1})
    newest = newest_per_key(rows.select("job_id", "extract_run_id", "_file", "_at"), ["job_id"], "extract_run_id")
    marks = newest.groupBy("_file", F.bitmap_bucket_number("_at").alias("_bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("_at")).alias("_marks"))
    bit = F.bitmap_bit_position("_at").cast("int")
    byte = F.conv(F.hex(F.substring("_marks", F.shiftright(bit, 3) + 1, F.lit(1))), 16, 10).cast("int")
    kept = rows.withColumn("_bucket", F.bitmap_bucket_number("_at")).join(F.broadcast(marks), ["_file", "_bucket"])
    return kept.where(F.getbit(byte, bit % 8) == 1).select(*schemas.UNIFIED_JOBS.names)


def query_only(unified: DataFrame) -> DataFrame:
    return unified.where(F.col("job_type") == "QUERY")


def latest_run(table_snapshots: DataFrame) -> DataFrame:
    """One row: the greatest snapshot_run_id."""
    return table_snapshots.agg(F.max("snapshot_run_id").alias("snapshot_run_id"))


def current_tables(table_snapshots: DataFrame) -> DataFrame:
    """Table rows of the latest catalog run, copies collapsed."""
    latest = latest_run(table_snapshots)
    return table_snapshots.join(latest, "snapshot_run_id").dropDuplicates(
        ["snapshot_run_id"] + TABLE_KEY)


def current_columns(table_snapshots: DataFrame, column_snapshots: DataFrame) -> DataFrame:
    """Column rows of the latest catalog run, copies collapsed."""
    latest = latest_run(table_snapshots)
    return column_snapshots.join(latest, "snapshot_run_id").dropDuplicates(
        ["snapshot_run_id"] + TABLE_KEY + ["column_name"])


def unify_catalog(table_snapshots: DataFrame, column_snapshots: DataFrame) -> DataFrame:
    """Tables of the latest run joined with their columns; a table without
    column rows keeps one row with null column fields."""
    tables = current_tables(table_snapshots).select(
        *TABLE_KEY, "table_type", "row_count", "size_bytes", "partition_column")
    cols = current_columns(table_snapshots, column_snapshots).select(
        *TABLE_KEY, "column_name", "ordinal_position", "data_type",
        (F.col("is_partitioning_column") == "YES").alias("is_partition"))
    return tables.join(cols, TABLE_KEY, "left").select(
        *TABLE_KEY, "table_type", "row_count", "size_bytes", "partition_column",
        "column_name", "ordinal_position", "data_type", "is_partition")
