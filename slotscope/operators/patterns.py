"""Query patterns and the per-pattern analyses built on them.

Patterns are computed once per unified QUERY job; every aggregate below
groups the patterned jobs, so the regex chain runs once per job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from slotscope.functions.common import count_where, failed, norm_user, sum0, table_fqn, utc_day
from slotscope.functions.sqltext import pattern_id, sql_pattern
from slotscope.operators.unify import unify_jobs

PATTERN_COLUMNS = ["pattern_id", "pattern", "n_runs", "n_failed", "n_users", "total_bytes",
                   "total_slot_ms", "first_seen", "last_seen"]


def with_patterns(query_jobs: DataFrame) -> DataFrame:
    """Add ``pattern`` and ``pattern_id`` to unified QUERY jobs; jobs whose
    text is null or normalises to nothing are left out."""
    p = query_jobs.withColumn("pattern", sql_pattern("query"))
    p = p.where(F.col("pattern").isNotNull() & (F.col("pattern") != ""))
    return p.withColumn("pattern_id", pattern_id("pattern"))


def patterned_jobs(raw_jobs: DataFrame) -> DataFrame:
    """Unified QUERY jobs that have a pattern, from raw job rows."""
    return having_pattern(normalised_jobs(raw_jobs))


def having_pattern(query_jobs: DataFrame) -> DataFrame:
    return query_jobs.where(F.col("pattern").isNotNull() & (F.col("pattern") != ""))


def normalised_jobs(raw_jobs: DataFrame) -> DataFrame:
    """All unified QUERY jobs with their pattern, null or empty where there is none.

    The text is normalised before the newest row per job is chosen. Filters
    on the pattern then stay above the dedup window, so Catalyst cannot push
    them down by inlining the regex chain, and the chain runs exactly once
    per row. The shuffle of the dedup also carries the pattern, which is
    shorter than the raw text.
    """
    unified = unify_jobs(raw_jobs.withColumn("pattern", sql_pattern("query")), extra=["pattern"])
    return unified.where(F.col("job_type") == "QUERY").withColumn("pattern_id", pattern_id("pattern"))


def query_patterns(patterned: DataFrame) -> DataFrame:
    """Runs, failures, users and cost per pattern."""
    return (patterned.groupBy("pattern_id", "pattern")
            .agg(F.count(F.lit(1)).alias("n_runs"),
                 count_where(failed()).alias("n_failed"),
                 F.count_distinct(norm_user()).alias("n_users"),
                 sum0("total_bytes_processed").alias("total_bytes"),
                 sum0("total_slot_ms").alias("total_slot_ms"),
                 F.min("creation_time").alias("first_seen"),
                 F.max("creation_time").alias("last_seen"))
            .select(*PATTERN_COLUMNS))


def select_star_usage(patterned: DataFrame) -> DataFrame:
    """Patterns that select every column, with runs, bytes and tables read."""
    star = patterned.where(F.col("pattern").contains("select *"))
    per_pattern = star.groupBy("pattern_id", "pattern").agg(
        F.count(F.lit(1)).alias("n_runs"),
        F.sum("total_bytes_processed").cast("bigint").alias("total_bytes"))
    tables = (star.select("pattern_id", F.explode("referenced_tables").alias("t"))
              .select("pattern_id", table_fqn("t").alias("table")).where(F.col("table").isNotNull())
              .groupBy("pattern_id").agg(F.count_distinct("table").alias("n_tables")))
    return (per_pattern.join(tables, "pattern_id", "left")
            .select("pattern_id", "pattern", "n_runs", "total_bytes",
                    F.coalesce("n_tables", F.lit(0)).cast("bigint").alias("n_tables")))


def pattern_daily_trend(patterned: DataFrame) -> DataFrame:
    return (patterned.groupBy("pattern_id", utc_day("creation_time").alias("day"))
            .agg(F.count(F.lit(1)).alias("n_runs"),
                 count_where(failed()).alias("n_failed"),
                 sum0("total_bytes_processed").alias("total_bytes"),
                 F.count_distinct(norm_user()).alias("n_users")))


def pattern_cost_trend_weekly(patterned: DataFrame) -> DataFrame:
    """Bytes and slot time per pattern and week from Monday, with the change from the calendar week before.

    A week without jobs counts as 0. The log's earliest week has none before it,
    so its changes are null.
    """
    weekly = patterned.groupBy("pattern_id", F.to_date(F.date_trunc("week", "creation_time")).alias("week_start")).agg(
        F.count(F.lit(1)).alias("n_runs"), sum0("total_bytes_processed").alias("total_bytes"), sum0("total_slot_ms").alias("total_slot_ms"))
    by_pattern = Window.partitionBy("pattern_id").orderBy("week_start")
    follows = F.lag("week_start").over(by_pattern) == F.date_sub("week_start", 7)
    first_week = patterned.agg(F.to_date(F.date_trunc("week", F.min("creation_time")))).scalar()

    def change(total: str) -> Column:
        before = F.when(follows, F.lag(total).over(by_pattern)).otherwise(0)
        return F.when(F.col("week_start") > F.col("_first"), F.col(total) - before)

    changes = weekly.withColumn("_first", first_week)
    return changes.withColumns({"bytes_change": change("total_bytes"), "slot_ms_change": change("total_slot_ms")}).drop("_first")


def new_patterns_per_day(patterned: DataFrame) -> DataFrame:
    """Patterns seen for the first time on each day, with their runs that day."""
    daily = patterned.groupBy("pattern_id", utc_day("creation_time").alias("day")).agg(
        F.count(F.lit(1)).alias("n_runs"), F.sum("total_bytes_processed").alias("bytes"))
    first_day = daily.groupBy("pattern_id").agg(F.min("day").alias("day"))
    return (daily.join(first_day, ["pattern_id", "day"])
            .groupBy("day")
            .agg(F.count(F.lit(1)).alias("n_new_patterns"),
                 F.sum("n_runs").cast("bigint").alias("n_runs_of_new"),
                 F.sum("bytes").cast("bigint").alias("new_bytes")))


def top_expensive_patterns(patterns: DataFrame, k: int = 20) -> DataFrame:
    """The k patterns that scanned the most bytes, with their share of all bytes.

    The ranking window has no partition key, but it only sees the k rows
    kept by a global top-k, which Spark computes as per-partition top-k.
    """
    all_bytes = patterns.agg(F.sum("total_bytes")).scalar()
    top = patterns.orderBy(F.col("total_bytes").desc(), F.col("pattern_id").asc()).limit(k)
    w = Window.orderBy(F.col("total_bytes").desc(), F.col("pattern_id").asc())
    return top.select(
        F.row_number().over(w).cast("int").alias("rank"), "pattern_id", "pattern", "n_runs",
        "total_bytes",
        F.when(all_bytes == 0, F.lit(None).cast("double"))
        .otherwise(F.col("total_bytes") / all_bytes).alias("share"))


def cache_hit_rate(patterned: DataFrame) -> DataFrame:
    eligible = patterned.where(F.col("cache_hit").isNotNull())
    return (eligible.groupBy("pattern_id")
            .agg(F.count(F.lit(1)).alias("n_eligible"),
                 count_where(F.col("cache_hit")).alias("n_hits"),
                 F.sum("total_bytes_billed").cast("bigint").alias("billed_bytes"))
            .select("pattern_id", "n_eligible", "n_hits",
                    (F.col("n_hits") / F.col("n_eligible")).alias("hit_rate"), "billed_bytes"))


def failure_rate_by_pattern(patterned: DataFrame, min_runs: int = 20) -> DataFrame:
    """Failure rate of frequently run patterns, with their most common error reason."""
    runs = patterned.groupBy("pattern_id").agg(
        F.count(F.lit(1)).alias("n_runs"), count_where(failed()).alias("n_failed"))
    reasons = (patterned.where(F.col("error_result.reason").isNotNull())
               .groupBy("pattern_id", F.col("error_result.reason").alias("reason"))
               .agg(F.count(F.lit(1)).alias("n")))
    # Most frequent reason, ties to the smaller reason: max of (n, -reason order).
    top = reasons.groupBy("pattern_id").agg(
        F.min_by("reason", F.struct((-F.col("n")).alias("neg_n"), F.col("reason")))
        .alias("top_reason"))
    return (runs.where(F.col("n_runs") >= min_runs).join(top, "pattern_id", "left")
            .select("pattern_id", "n_runs", "n_failed",
                    (F.col("n_failed") / F.col("n_runs")).alias("failure_rate"), "top_reason"))


def exact_repeat_queries(query_jobs: DataFrame) -> DataFrame:
    """Byte-identical successful SELECT texts run at least twice per project.

    Texts are grouped by their MD5 rather than by the text itself, which keeps
    shuffle keys small when queries run to tens of kilobytes.
    """
    ok = query_jobs.where((F.col("statement_type") == "SELECT") & F.col("query").isNotNull()
                          & F.col("error_result").isNull())
    ok = ok.withColumn("text_md5", F.md5("query"))
    return (ok.groupBy("project_id", "text_md5")
            .agg(F.count(F.lit(1)).alias("n_runs"),
                 F.count_distinct(norm_user()).alias("n_users"),
                 count_where(F.col("cache_hit")).alias("n_cache_hits"),
                 F.sum("total_bytes_processed").cast("bigint").alias("total_bytes"),
                 F.min("creation_time").alias("first_run"),
                 F.max("creation_time").alias("last_run"))
            .where(F.col("n_runs") >= 2))
