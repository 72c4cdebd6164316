"""Cost attribution and activity jobs over unified jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from slotscope.operators import capacity, cost
from slotscope.operators import timeline as tl
from slotscope.plans.inputs import Inputs


def cost_by_user(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cost.cost_by_user(Inputs(spark, tables_dir).unified)


def cost_by_project_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cost.cost_by_project_day(Inputs(spark, tables_dir).unified)


def cost_by_label_team(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cost.cost_by_label_team(Inputs(spark, tables_dir).unified)


def statement_type_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cost.statement_type_mix(Inputs(spark, tables_dir).unified)


def workload_cost_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cost.workload_cost_rollup(Inputs(spark, tables_dir).unified)


def reservation_utilization(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cost.reservation_utilization(Inputs(spark, tables_dir).unified)


def expensive_failures(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cost.expensive_failures(Inputs(spark, tables_dir).unified)


def script_parent_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cost.script_parent_rollup(Inputs(spark, tables_dir).unified)


def error_message_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cost.error_message_groups(Inputs(spark, tables_dir).unified)


def daily_active_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cost.daily_active_users(Inputs(spark, tables_dir).unified)


def stuck_jobs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cost.stuck_jobs(Inputs(spark, tables_dir).unified)


def slot_usage_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cost.slot_usage_by_hour(Inputs(spark, tables_dir).unified)


def pattern_runtime_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tl.pattern_runtime_percentiles(Inputs(spark, tables_dir).patterned)


def slow_query_outliers(spark: SparkSession, tables_dir: str, min_n: int = 10,
                        factor: float = 3) -> DataFrame:
    return tl.slow_query_outliers(Inputs(spark, tables_dir).patterned_once, min_n, factor)


def queue_wait_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tl.queue_wait_stats(Inputs(spark, tables_dir).unified)


def user_sessions(spark: SparkSession, tables_dir: str, gap_minutes: int = 30) -> DataFrame:
    return tl.user_sessions(Inputs(spark, tables_dir).unified, gap_minutes)


def peak_concurrency(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tl.peak_concurrency(Inputs(spark, tables_dir).unified)


def retry_after_failure(spark: SparkSession, tables_dir: str, within_minutes: int = 15) -> DataFrame:
    return tl.retry_after_failure(Inputs(spark, tables_dir).patterned, within_minutes)


def cost_anomalies(spark: SparkSession, tables_dir: str, window_days: int = 14,
                   z_min: float = 3) -> DataFrame:
    daily = cost.cost_by_project_day(Inputs(spark, tables_dir).unified)
    return tl.cost_anomalies(daily, window_days, z_min)


def reservation_sizing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Slots that would cover each reservation's load for 50, 90 and 99 percent of the time."""
    return capacity.reservation_sizing(Inputs(spark, tables_dir).unified)
