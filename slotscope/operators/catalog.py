"""Catalog views: current tables and columns, definition history, schema
drift, growth and view dependencies. All windows run per table over its
snapshots, a few rows per table per week."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from slotscope.functions.common import catalog_fqn
from slotscope.operators.unify import TABLE_KEY, current_columns, current_tables

SNAP_KEY = ["snapshot_run_id"] + TABLE_KEY


def column_counts(column_snapshots: DataFrame) -> DataFrame:
    return column_snapshots.groupBy(*SNAP_KEY).agg(F.count_distinct("column_name").alias("n_columns"))


def catalog_table_list(table_snapshots: DataFrame, column_snapshots: DataFrame) -> DataFrame:
    tables = current_tables(table_snapshots)
    counts = column_counts(column_snapshots)
    return (tables.join(counts, SNAP_KEY, "left")
            .select(*TABLE_KEY, "table_type", "row_count", "size_bytes", "partition_column",
                    "clustering_columns",
                    F.coalesce("n_columns", F.lit(0)).cast("bigint").alias("n_columns")))


def catalog_column_list(table_snapshots: DataFrame, column_snapshots: DataFrame) -> DataFrame:
    cols = current_columns(table_snapshots, column_snapshots)
    return cols.select(*TABLE_KEY, "column_name", "ordinal_position", "data_type",
                       (F.col("is_nullable") == "YES").alias("nullable"),
                       (F.col("is_partitioning_column") == "YES").alias("is_partition"),
                       F.col("clustering_ordinal_position").alias("clustering_position"))


def snapshot_of_run(table_snapshots: DataFrame, column_snapshots: DataFrame,
                    run_id: str) -> DataFrame:
    """Tables of one catalog run with their column counts."""
    tables = (table_snapshots.where(F.col("snapshot_run_id") == run_id)
              .dropDuplicates(SNAP_KEY))
    counts = column_counts(column_snapshots.where(F.col("snapshot_run_id") == run_id))
    return (tables.join(counts, SNAP_KEY, "left")
            .select(*TABLE_KEY, "table_type", "creation_time", "row_count", "size_bytes",
                    "partition_column", "clustering_columns",
                    F.coalesce("n_columns", F.lit(0)).cast("bigint").alias("n_columns")))


def catalog_scd_history(table_snapshots: DataFrame) -> DataFrame:
    """One row per stretch of consecutive catalog runs in which a table's
    definition (type, partitioning, clustering, DDL) stayed the same.

    A version starts at the table's own snapshot time. It ends at the table's
    snapshot time in its next snapshot with another definition, or, when the
    table is missing from the next catalog run, at that run's start (its
    earliest snapshot time); a table that returns starts a new version. The
    run list is one row per weekly catalog run.
    """
    runs = table_snapshots.groupBy("snapshot_run_id").agg(F.min("snapshot_time").alias("_run_time"))
    run_order = Window.orderBy("snapshot_run_id")
    runs = (runs.withColumn("_run_no", F.row_number().over(run_order))
            .withColumn("_next_run_time", F.lead("_run_time").over(run_order)))
    snaps = (table_snapshots.dropDuplicates(SNAP_KEY)
             .select(*SNAP_KEY, "snapshot_time", "table_type", "partition_column",
                     "clustering_columns", "ddl")
             .join(runs.select("snapshot_run_id", "_run_no", "_next_run_time"),
                   "snapshot_run_id"))
    w = Window.partitionBy(*TABLE_KEY).orderBy("_run_no")
    defn = F.struct("table_type", "partition_column", "clustering_columns", "ddl")
    prev_run = F.lag("_run_no").over(w)
    marked = snaps.withColumn(
        "_new", F.when(prev_run.isNull() | (prev_run != F.col("_run_no") - 1)
                       | ~F.lag(defn).over(w).eqNullSafe(defn), 1).otherwise(0))
    marked = marked.withColumn("_ver", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    versions = marked.groupBy(*TABLE_KEY, "_ver").agg(
        F.min_by("snapshot_time", "_run_no").alias("valid_from"),
        F.min("_run_no").alias("_first_run"),
        F.max("_run_no").alias("_last_run"),
        F.max_by("_next_run_time", "_run_no").alias("_after_last"),
        F.min_by(defn, "_run_no").alias("_d"))
    wv = Window.partitionBy(*TABLE_KEY).orderBy("_ver")
    continues = F.lead("_first_run").over(wv) == F.col("_last_run") + 1
    valid_to = F.when(continues, F.lead("valid_from").over(wv)).otherwise(F.col("_after_last"))
    return versions.select(*TABLE_KEY, "valid_from", valid_to.alias("valid_to"),
                           valid_to.isNull().alias("is_current"), "_d.*")


def schema_drift_report(column_snapshots: DataFrame) -> DataFrame:
    """Columns added, dropped or retyped between a table's consecutive
    snapshots (runs in which it has column rows)."""
    cols = column_snapshots.select(*SNAP_KEY, "column_name", "data_type").dropDuplicates(
        SNAP_KEY + ["column_name"])
    runs = cols.select(*SNAP_KEY).distinct()
    w = Window.partitionBy(*TABLE_KEY).orderBy("snapshot_run_id")
    pairs = runs.withColumn("previous_run_id", F.lag("snapshot_run_id").over(w)).where(
        F.col("previous_run_id").isNotNull())
    later = cols.join(pairs, SNAP_KEY).select(
        *TABLE_KEY, "snapshot_run_id", "previous_run_id", "column_name",
        F.col("data_type").alias("new_type"))
    earlier = cols.select(*TABLE_KEY, F.col("snapshot_run_id").alias("previous_run_id"),
                          "column_name", F.col("data_type").alias("old_type"))
    earlier = earlier.join(pairs.select(*TABLE_KEY, "snapshot_run_id", "previous_run_id"),
                           TABLE_KEY + ["previous_run_id"])
    both = later.join(earlier, TABLE_KEY + ["snapshot_run_id", "previous_run_id", "column_name"],
                      "full_outer")
    change = (F.when(F.col("old_type").isNull() & F.col("new_type").isNotNull(), "added")
              .when(F.col("new_type").isNull(), "dropped")
              .when(F.col("old_type") != F.col("new_type"), "type_changed"))
    return (both.withColumn("change", change).where(F.col("change").isNotNull())
            .select(*TABLE_KEY, "column_name", "snapshot_run_id", "change", "old_type",
                    "new_type", "previous_run_id"))


def table_growth(table_snapshots: DataFrame) -> DataFrame:
    snaps = table_snapshots.dropDuplicates(SNAP_KEY).select(
        *TABLE_KEY, "snapshot_run_id", "snapshot_time", "row_count", "size_bytes")
    w = Window.partitionBy(*TABLE_KEY).orderBy("snapshot_time", "snapshot_run_id")
    prev_t = F.lag("snapshot_time").over(w)
    return snaps.select(
        *TABLE_KEY, "snapshot_run_id", "snapshot_time", "row_count", "size_bytes",
        (F.col("row_count") - F.lag("row_count").over(w)).alias("row_delta"),
        (F.col("size_bytes") - F.lag("size_bytes").over(w)).alias("size_delta"),
        ((F.unix_micros("snapshot_time") - F.unix_micros(prev_t)) / F.lit(86400e6))
        .alias("days_since_previous"))


# Backtick-quoted three-part names directly after FROM or JOIN.
VIEW_SOURCE = r"(?i)(?<![A-Za-z0-9_])(?:from|join)[\t\n\f\r ]+`([^`.]+\.[^`.]+\.[^`.]+)`"


def view_dependencies(table_snapshots: DataFrame) -> DataFrame:
    tables = current_tables(table_snapshots)
    views = tables.where(F.col("table_type").isin("VIEW", "MATERIALIZED VIEW")).select(
        catalog_fqn().alias("view"),
        F.explode(F.array_distinct(F.regexp_extract_all("ddl", F.lit(VIEW_SOURCE), 1)))
        .alias("source"))
    names = tables.select(catalog_fqn().alias("source"), F.lit(True).alias("_known"))
    return (views.join(names, "source", "left")
            .select("view", "source",
                    F.coalesce("_known", F.lit(False)).alias("source_in_catalog")))
