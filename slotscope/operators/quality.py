"""Checks on the landed job log and the extraction manifest."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

from slotscope import schemas
from slotscope.functions.common import hours_between, table_fqn
from slotscope.operators.unify import TABLE_KEY

VALID_STATES = ["PENDING", "RUNNING", "DONE"]


def _blank(c: str) -> Column:
    return F.col(c).isNull() | (F.trim(F.col(c)) == "")


def validity_checks() -> list[tuple[str, Column]]:
    """(reason, failing condition) of each job-row check, in testing order.

    ``unknown_run`` reads ``_known_run``, set by :func:`with_known_run`.
    A comparison with a missing time is never a failure.
    """
    return [
        ("empty_job_id", _blank("job_id")),
        ("bad_state", F.col("state").isNull() | ~F.col("state").isin(VALID_STATES)),
        ("start_before_creation", F.col("start_time") < F.col("creation_time")),
        ("end_before_start", F.col("end_time") < F.col("start_time")),
        ("done_without_end", (F.col("state") == "DONE") & F.col("end_time").isNull()),
        ("query_without_text", (F.col("job_type") == "QUERY") & ~F.coalesce(F.col("query").rlike(r"\S"), F.lit(False))),
        ("negative_bytes", (F.col("total_bytes_processed") < 0) | (F.col("total_bytes_billed") < 0)
         | (F.col("total_slot_ms") < 0)),
        ("unknown_run", F.col("_known_run").isNull()),
    ]


STAGING_CHECKS = ["empty_job_id", "bad_state", "start_before_creation", "end_before_start",
                  "done_without_end", "unknown_run"]


def with_known_run(jobs: DataFrame, logs_runs: DataFrame) -> DataFrame:
    """Flag rows whose extract_run_id is a logs run of the manifest. The
    manifest holds a few rows per day, so Spark broadcasts it by its size."""
    runs = logs_runs.select(F.col("run_id").alias("extract_run_id"),
                            F.lit(True).alias("_known_run")).distinct()
    return jobs.join(runs, "extract_run_id", "left")


def quarantine_invalid_jobs(jobs: DataFrame, logs_runs: DataFrame) -> DataFrame:
    """One row per (job_id, extract_run_id, failed check)."""
    flagged = with_known_run(jobs, logs_runs)
    reasons = F.filter(
        F.array(*[F.when(cond, F.lit(name)) for name, cond in validity_checks()]),
        lambda x: x.isNotNull())
    return (flagged.select("job_id", "extract_run_id", "creation_time",
                           F.explode(reasons).alias("reason"))
            .dropDuplicates(["job_id", "extract_run_id", "reason"])
            .select("job_id", "extract_run_id", "reason", "creation_time"))


def split_staging(jobs: DataFrame, logs_runs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid rows, quarantined rows with the first failed check as reason)."""
    checks = dict(validity_checks())
    first = reduce(lambda acc, name: acc.when(checks[name], F.lit(name)),
                   STAGING_CHECKS[1:], F.when(checks[STAGING_CHECKS[0]], F.lit(STAGING_CHECKS[0])))
    flagged = with_known_run(jobs, logs_runs).withColumn("reason", first)
    cols = [f.name for f in schemas.QUERY_JOBS.fields]
    valid = flagged.where(F.col("reason").isNull()).select(*cols)
    bad = flagged.where(F.col("reason").isNotNull()).select(*cols, "reason")
    return valid, bad


def duplicate_job_deliveries(jobs: DataFrame) -> DataFrame:
    """Copies within each run, and jobs delivered again after earlier runs.

    The earlier state of a job comes from a lag over that job's own runs, a
    handful of rows per job.
    """
    per_run = jobs.groupBy("extract_run_id").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_distinct("job_id").alias("n_jobs"))
    distinct_rows = jobs.select("job_id", "extract_run_id", "state").dropDuplicates(
        ["job_id", "extract_run_id"])
    w = Window.partitionBy("job_id").orderBy("extract_run_id")
    seen = distinct_rows.withColumn("_prev_state", F.lag("state").over(w)).withColumn(
        "_prev_run", F.lag("extract_run_id").over(w))
    again = seen.where(F.col("_prev_run").isNotNull()).groupBy("extract_run_id").agg(
        F.count(F.lit(1)).alias("n_redelivered"),
        F.count_if(~F.col("state").eqNullSafe(F.col("_prev_state"))).alias("n_state_changed"))
    return (per_run.join(again, "extract_run_id", "left")
            .select("extract_run_id", "n_rows", "n_jobs",
                    (F.col("n_rows") - F.col("n_jobs")).alias("n_copies"),
                    F.coalesce("n_redelivered", F.lit(0)).cast("bigint").alias("n_redelivered"),
                    F.coalesce("n_state_changed", F.lit(0)).cast("bigint").alias("n_state_changed")))


def late_arriving_jobs(jobs: DataFrame, logs_runs: DataFrame) -> DataFrame:
    runs = logs_runs.select(F.col("run_id").alias("extract_run_id"), "window_start",
                            "window_end").dropDuplicates(["extract_run_id"])
    rows = jobs.select("job_id", "extract_run_id", "creation_time", "state", "extracted_at") \
        .dropDuplicates(["job_id", "extract_run_id"])
    joined = rows.join(runs, "extract_run_id")
    before = F.col("window_start").isNotNull() & (F.col("creation_time") < F.col("window_start"))
    after = F.col("window_end").isNotNull() & (F.col("creation_time") >= F.col("window_end"))
    return joined.where(before | after).select(
        "job_id", "extract_run_id", "creation_time", "state", "window_start", "window_end",
        F.when(before, "before_window").otherwise("after_window").alias("position"),
        hours_between("extracted_at", "creation_time").alias("delay_hours"))


def job_log_quality_report(jobs: DataFrame) -> DataFrame:
    """Row count, nulls and empty values of every job-log column, in one pass.

    A string is empty when nothing but white space remains; a list is empty
    when it has no elements.
    """
    fields = schemas.QUERY_JOBS.fields
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for f in fields:
        aggs.append(F.count_if(F.col(f.name).isNull()).alias(f"n_null__{f.name}"))
        if isinstance(f.dataType, StringType):
            aggs.append(F.count_if(F.col(f.name).rlike(r"^\s*$")).alias(f"n_empty__{f.name}"))
        elif isinstance(f.dataType, ArrayType):
            aggs.append(F.count_if(F.size(F.col(f.name)) == 0).alias(f"n_empty__{f.name}"))
        else:
            aggs.append(F.lit(None).cast("bigint").alias(f"n_empty__{f.name}"))
    wide = jobs.agg(*aggs)
    per_col = F.explode(F.array(*[
        F.struct(F.lit(f.name).alias("column_name"), F.col(f"n_null__{f.name}").alias("n_null"),
                 F.col(f"n_empty__{f.name}").cast("bigint").alias("n_empty"))
        for f in fields])).alias("c")
    return wide.select(F.col("_rows").alias("n_rows"), per_col).select(
        "c.column_name", "n_rows", F.col("c.n_null").cast("bigint").alias("n_null"),
        (F.col("c.n_null") / F.col("n_rows")).alias("null_share"), "c.n_empty")


def extract_run_health(jobs: DataFrame, logs_runs: DataFrame) -> DataFrame:
    runs = logs_runs.select(
        "run_id", "status",
        hours_between("window_end", "window_start").alias("window_hours"),
        F.floor((F.unix_micros("finished_at") - F.unix_micros("started_at")) / F.lit(1e6))
        .cast("bigint").alias("duration_s"),
        F.lit(True).alias("listed")).dropDuplicates(["run_id"])
    landed = jobs.groupBy(F.col("extract_run_id").alias("run_id")).agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_distinct("job_id").alias("n_jobs"))
    both = runs.join(landed, "run_id", "full_outer")
    listed = F.coalesce("listed", F.lit(False))
    n_rows = F.coalesce("n_rows", F.lit(0)).cast("bigint")
    return both.select(
        "run_id", listed.alias("listed"), "status", "window_hours", "duration_s",
        n_rows.alias("n_rows"), F.coalesce("n_jobs", F.lit(0)).cast("bigint").alias("n_jobs"),
        (((F.col("status") == "FAILED") & (n_rows > 0)) | ~listed).alias("suspect"))


def extract_window_gaps(logs_runs: DataFrame) -> DataFrame:
    """Stretches no successful job-log window covered.

    The manifest holds a few runs per day, so the ordered scan over all
    windows handles one row per run for the whole history.
    """
    ok = logs_runs.where((F.col("status") == "SUCCESS") & F.col("window_start").isNotNull()
                         & F.col("window_end").isNotNull()).select("window_start", "window_end")
    w = Window.orderBy("window_start", "window_end")
    covered_until = F.max("window_end").over(w.rowsBetween(Window.unboundedPreceding, -1))
    gaps = (ok.withColumn("_reach", covered_until)
            .where(F.col("_reach").isNotNull() & (F.col("window_start") > F.col("_reach")))
            .select(F.col("_reach").alias("gap_start"), F.col("window_start").alias("gap_end")))
    failed = logs_runs.where(F.col("status") == "FAILED").select("started_at")
    # Each failed run belongs to at most one gap: the last gap starting at or
    # before it. An ordered union finds it without pairing every run with every gap.
    marks = (gaps.select(F.col("gap_start").alias("t"), F.lit(0).alias("kind"), "gap_start")
             .unionByName(failed.select(F.col("started_at").alias("t"), F.lit(1).alias("kind"),
                                        F.lit(None).cast("timestamp").alias("gap_start"))))
    wm = Window.orderBy("t", "kind").rowsBetween(Window.unboundedPreceding, 0)
    owned = (marks.withColumn("_g", F.last("gap_start", ignorenulls=True).over(wm))
             .where((F.col("kind") == 1) & F.col("_g").isNotNull())
             .select(F.col("_g").alias("gap_start"), "t"))
    counted = (owned.join(gaps, "gap_start").where(F.col("t") <= F.col("gap_end"))
               .groupBy("gap_start").agg(F.count(F.lit(1)).alias("n_failed_runs")))
    return (gaps.join(counted, "gap_start", "left")
            .select("gap_start", "gap_end",
                    hours_between("gap_end", "gap_start").alias("gap_hours"),
                    F.coalesce("n_failed_runs", F.lit(0)).cast("bigint").alias("n_failed_runs")))


def orphan_references(unified: DataFrame, table_snapshots: DataFrame) -> DataFrame:
    known = table_snapshots.select(
        F.concat_ws(".", *TABLE_KEY).alias("name")).distinct()
    refs = (unified.select("job_id", "creation_time",
                           F.explode(F.array_distinct(F.transform("referenced_tables", table_fqn)))
                           .alias("name"))
            .join(known, "name", "left_anti")
            .groupBy("name").agg(F.count(F.lit(1)).alias("n_jobs"),
                                 F.max("creation_time").alias("last_seen"))
            .select(F.lit("table").alias("kind"), "name", "n_jobs", "last_seen"))
    ids = unified.select(F.col("job_id").alias("name"))
    parents = (unified.where(F.col("parent_job_id").isNotNull())
               .select(F.col("parent_job_id").alias("name"), "creation_time")
               .join(ids, "name", "left_anti")
               .groupBy("name").agg(F.count(F.lit(1)).alias("n_jobs"),
                                    F.max("creation_time").alias("last_seen"))
               .select(F.lit("parent").alias("kind"), "name", "n_jobs", "last_seen"))
    return refs.unionByName(parents)


def catalog_snapshot_completeness(table_snapshots: DataFrame,
                                  column_snapshots: DataFrame) -> DataFrame:
    key = ["snapshot_run_id"] + TABLE_KEY
    t_rows = table_snapshots.groupBy("snapshot_run_id").agg(
        F.count(F.lit(1)).alias("_rows"), F.count_distinct(*TABLE_KEY).alias("n_tables"))
    tables = table_snapshots.select(*key).distinct()
    cols = column_snapshots.select(*key, "column_name", "ordinal_position")
    per_table = cols.groupBy(*key).agg(
        F.count_distinct("column_name").alias("_ncols"),
        F.count_distinct("ordinal_position").alias("_npos"),
        F.min("ordinal_position").alias("_minpos"), F.max("ordinal_position").alias("_maxpos"))
    col_keys = cols.select(*key, "column_name").distinct()
    c_stats = col_keys.join(tables.withColumn("_t", F.lit(True)), key, "left").groupBy(
        "snapshot_run_id").agg(
        F.count(F.lit(1)).alias("n_columns"),
        F.count_if(F.col("_t").isNull()).alias("n_columns_without_table"))
    bad = per_table.where(~((F.col("_npos") == F.col("_ncols")) & (F.col("_minpos") == 1)
                            & (F.col("_maxpos") == F.col("_ncols"))))
    n_bad = bad.groupBy("snapshot_run_id").agg(F.count(F.lit(1)).alias("n_bad_positions"))
    without = (tables.join(per_table.select(*key), key, "left_anti")
               .groupBy("snapshot_run_id").agg(F.count(F.lit(1)).alias("n_tables_without_columns")))
    runs = (table_snapshots.select("snapshot_run_id")
            .unionByName(column_snapshots.select("snapshot_run_id")).distinct())
    out = (runs.join(t_rows, "snapshot_run_id", "left").join(c_stats, "snapshot_run_id", "left")
           .join(without, "snapshot_run_id", "left").join(n_bad, "snapshot_run_id", "left"))
    def z(c):
        return F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
    return out.select(
        "snapshot_run_id", z("n_tables"),
        (F.coalesce("_rows", F.lit(0)) - F.coalesce("n_tables", F.lit(0))).cast("bigint")
        .alias("n_table_copies"),
        z("n_columns"), z("n_tables_without_columns"), z("n_columns_without_table"),
        z("n_bad_positions"))
