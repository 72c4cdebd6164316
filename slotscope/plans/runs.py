"""Jobs over the advisor's own run logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from slotscope.operators import runlog
from slotscope.plans import stages
from slotscope.plans.inputs import Inputs
from slotscope.session import new_work_dir


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Inputs(spark, tables_dir).table("run_log_lines")


def _summaries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return runlog.summarize_runs(runlog.parse_run_log(_lines(spark, tables_dir)))


def parse_run_log(spark: SparkSession, tables_dir: str, warehouse: str | None = None) -> DataFrame:
    """Write the table run_log: time, level and message of every log line."""
    return stages.store(runlog.parse_run_log(_lines(spark, tables_dir)), "run_log", warehouse)


def summarize_advisor_runs(spark: SparkSession, tables_dir: str, warehouse: str | None = None) -> DataFrame:
    """Write the tables run_log and, from it, run_summaries: one row per log."""
    warehouse = warehouse or new_work_dir(spark, "run_summaries")
    parsed = parse_run_log(spark, tables_dir, warehouse)
    return stages.store(runlog.summarize_runs(parsed), "run_summaries", warehouse)


def run_log_quarantine(spark: SparkSession, tables_dir: str, warehouse: str | None = None) -> DataFrame:
    """Write the table unparsed_log_lines: lines that aren't in the logger's format."""
    return stages.store(runlog.run_log_quarantine(_lines(spark, tables_dir)), "unparsed_log_lines", warehouse)


def step_duration_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return runlog.step_duration_stats(spark, _summaries(spark, tables_dir))


def run_failures_by_step(spark: SparkSession, tables_dir: str) -> DataFrame:
    return runlog.run_failures_by_step(_summaries(spark, tables_dir))


def run_daily_health(spark: SparkSession, tables_dir: str) -> DataFrame:
    return runlog.run_daily_health(_summaries(spark, tables_dir))
