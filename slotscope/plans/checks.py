"""Data-quality jobs over the landed job log, the manifest and the catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from slotscope.operators import quality as q
from slotscope.plans import stages
from slotscope.plans.inputs import Inputs


def quarantine_invalid_jobs(spark: SparkSession, tables_dir: str, warehouse: str | None = None) -> DataFrame:
    """Write the table invalid_jobs: job rows that fail a check, once per reason."""
    i = Inputs(spark, tables_dir)
    return stages.store(q.quarantine_invalid_jobs(i.jobs, i.logs_runs), "invalid_jobs", warehouse)


def duplicate_job_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return q.duplicate_job_deliveries(Inputs(spark, tables_dir).jobs)


def late_arriving_jobs(spark: SparkSession, tables_dir: str) -> DataFrame:
    i = Inputs(spark, tables_dir)
    return q.late_arriving_jobs(i.jobs, i.logs_runs)


def job_log_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return q.job_log_quality_report(Inputs(spark, tables_dir).jobs)


def extract_run_health(spark: SparkSession, tables_dir: str) -> DataFrame:
    i = Inputs(spark, tables_dir)
    return q.extract_run_health(i.jobs, i.logs_runs)


def extract_window_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return q.extract_window_gaps(Inputs(spark, tables_dir).logs_runs)


def orphan_references(spark: SparkSession, tables_dir: str) -> DataFrame:
    i = Inputs(spark, tables_dir)
    return q.orphan_references(i.unified, i.table_snapshots)


def catalog_snapshot_completeness(spark: SparkSession, tables_dir: str) -> DataFrame:
    i = Inputs(spark, tables_dir)
    return q.catalog_snapshot_completeness(i.table_snapshots, i.column_snapshots)
