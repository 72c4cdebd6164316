"""Workload analysis jobs: patterns, usage, costs of patterns, recommendations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotscope.operators import idleness
from slotscope.operators import patterns as pat
from slotscope.operators import recommend as rec
from slotscope.operators import unify, views
from slotscope.operators import usage as use
from slotscope.plans import stages
from slotscope.plans.inputs import Inputs
from slotscope.session import new_work_dir, saved


def unify_job_batches(spark: SparkSession, tables_dir: str, warehouse: str | None = None) -> DataFrame:
    """Write the table unified_jobs: one row per job, the newest extraction winning."""
    return stages.store(Inputs(spark, tables_dir).unified, "unified_jobs", warehouse)


def unify_catalog(spark: SparkSession, tables_dir: str, warehouse: str | None = None) -> DataFrame:
    """Write the table unified_catalog: the latest catalog run's tables joined with their columns."""
    i = Inputs(spark, tables_dir)
    return stages.store(unify.unify_catalog(i.table_snapshots, i.column_snapshots), "unified_catalog", warehouse)


def query_patterns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs, failures, users and cost per query pattern."""
    return Inputs(spark, tables_dir).patterns


def table_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Queries, users and bytes per table read."""
    i = Inputs(spark, tables_dir)
    return use.table_usage(i.query_jobs, i.current_tables)


def filter_column_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each catalog column is filtered on."""
    i = Inputs(spark, tables_dir)
    return use.filter_column_usage(i.patterned, i.current_columns)


def build_recommendations(spark: SparkSession, tables_dir: str,
                          min_share: float = 0.01, warehouse: str | None = None) -> DataFrame:
    """Write the table recommendations: ranked repeated queries, unused tables and filter columns."""
    return stages.store(recommendations_of(Inputs(spark, tables_dir), min_share), "recommendations", warehouse)


def recommendations_of(i: Inputs, min_share: float = 0.01) -> DataFrame:
    patterned = i.patterned_once
    usage = use.table_usage(i.query_jobs_once, i.current_tables)
    filters = use.filter_column_usage(patterned, i.current_columns)
    return rec.build_recommendations(pat.query_patterns(patterned), usage, filters,
                                     i.current_tables, min_share)


def select_star_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pat.select_star_usage(Inputs(spark, tables_dir).patterned_once)


def pattern_daily_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pat.pattern_daily_trend(Inputs(spark, tables_dir).patterned)


def pattern_cost_trend_weekly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly bytes and slot time per query pattern, with the change from the week before."""
    return pat.pattern_cost_trend_weekly(Inputs(spark, tables_dir).patterned_once)


def idle_table_return_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely a table left unread for some days is to be read again."""
    return idleness.idle_table_return_rate(Inputs(spark, tables_dir).unified)


def new_patterns_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pat.new_patterns_per_day(Inputs(spark, tables_dir).patterned_once)


def top_expensive_patterns(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    return pat.top_expensive_patterns(saved(Inputs(spark, tables_dir).patterns), k)


def cache_hit_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pat.cache_hit_rate(Inputs(spark, tables_dir).patterned)


def failure_rate_by_pattern(spark: SparkSession, tables_dir: str, min_runs: int = 20) -> DataFrame:
    return pat.failure_rate_by_pattern(Inputs(spark, tables_dir).patterned_once, min_runs)


def exact_repeat_queries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pat.exact_repeat_queries(Inputs(spark, tables_dir).query_jobs)


def table_access_by_user(spark: SparkSession, tables_dir: str) -> DataFrame:
    return use.table_access_by_user(Inputs(spark, tables_dir).query_jobs)


def join_pair_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return use.join_pair_usage(Inputs(spark, tables_dir).query_jobs)


def partition_filter_missing(spark: SparkSession, tables_dir: str) -> DataFrame:
    i = Inputs(spark, tables_dir)
    return use.partition_filter_missing(i.patterned, i.current_tables)


def clustering_candidates(spark: SparkSession, tables_dir: str,
                          min_bytes: int = 1073741824, k: int = 4) -> DataFrame:
    i = Inputs(spark, tables_dir)
    filters = use.filter_column_usage(i.patterned, i.current_columns)
    return use.clustering_candidates(filters, i.current_tables, min_bytes, k)


def unused_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    i = Inputs(spark, tables_dir)
    return use.unused_columns(i.patterned_once, i.current_tables, i.current_columns)


def large_unpartitioned_tables(spark: SparkSession, tables_dir: str,
                               min_bytes: int = 10737418240) -> DataFrame:
    i = Inputs(spark, tables_dir)
    return use.large_unpartitioned_tables(i.query_jobs, i.current_tables, min_bytes)


def stale_tables(spark: SparkSession, tables_dir: str, as_of=None, days: int = 30) -> DataFrame:
    i = Inputs(spark, tables_dir)
    if as_of is None:
        as_of = i.jobs.agg(F.max("extracted_at")).scalar()
    return use.stale_tables(i.unified, i.current_tables, as_of, days)


def analyze_workload(spark: SparkSession, tables_dir: str, warehouse: str | None = None) -> DataFrame:
    """Write the pattern, table-usage and filter-usage tables from one set of
    unified jobs and return the pattern rows."""
    i = Inputs(spark, tables_dir)
    wh = stages.Warehouse(warehouse or new_work_dir(spark, "analyze_workload"))
    unified = stages.write_table(i.unified, wh.table("unified_jobs"))
    out = stages.analyse(spark, wh, unified, i.table_snapshots, i.column_snapshots)
    return out["query_patterns"]


def inputs_before(spark: SparkSession, tables_dir: str, cut) -> Inputs:
    """The inputs as they stood before ``cut``: job rows extracted earlier and
    catalog runs taken earlier."""
    i = Inputs(spark, tables_dir)
    cut_ts = F.lit(cut).cast("timestamp")
    early = Inputs(spark, tables_dir)
    early.jobs = i.jobs.where(F.col("extracted_at") < cut_ts)
    early.table_snapshots = i.table_snapshots.where(F.col("snapshot_time") < cut_ts)
    runs = early.table_snapshots.select("snapshot_run_id").distinct()
    early.column_snapshots = i.column_snapshots.join(runs, "snapshot_run_id", "left_semi")
    return early


def recommendation_diff(spark: SparkSession, tables_dir: str,
                        cut: str = "2026-10-15T00:00:00Z", min_share: float = 0.01) -> DataFrame:
    """Recommendations new, resolved or kept since the data as of ``cut``."""
    previous = recommendations_of(inputs_before(spark, tables_dir, cut), min_share)
    current = recommendations_of(Inputs(spark, tables_dir), min_share)
    return rec.recommendation_diff(previous, current)


def table_cost_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Query cost split evenly over the tables each query reads."""
    return use.table_cost_share(Inputs(spark, tables_dir).query_jobs)


def materialized_view_candidates(spark: SparkSession, tables_dir: str, per_join: int = 3) -> DataFrame:
    """Views whose groups would answer many query patterns, with what those cost so far."""
    i = Inputs(spark, tables_dir)
    return views.materialized_view_candidates(i.patterned_once, i.current_columns, per_join)
