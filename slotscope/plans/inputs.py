"""Shared, lazily built inputs of the jobs in one folder of tables."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotscope.operators import patterns as pat
from slotscope.operators import unify
from slotscope.session import saved, shared_dir
from slotscope.sources.tables import read_input


class Inputs:
    """The advisor's tables in ``tables_dir`` and the views derived from them.

    Everything is a lazy DataFrame; nothing is computed until a job's result
    is used, and Catalyst prunes each scan to the columns a job needs.
    """

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables_dir = tables_dir
        # Jobs checkpoint into the shared folder; resolve it up front so a
        # local session without the setting gets a folder of its own.
        shared_dir(spark)
        # Days and hours of the advisor are UTC calendar boundaries.
        spark.conf.set("spark.sql.session.timeZone", "UTC")

    def table(self, name: str) -> DataFrame:
        return read_input(self.spark, self.tables_dir, name)

    @cached_property
    def jobs(self) -> DataFrame:
        return self.table("query_jobs")

    @cached_property
    def unified(self) -> DataFrame:
        return unify.unify_jobs(self.jobs)

    @cached_property
    def query_jobs(self) -> DataFrame:
        """Unified jobs of type QUERY."""
        return unify.query_only(self.unified)

    @cached_property
    def patterned(self) -> DataFrame:
        """Unified QUERY jobs with a non-empty pattern."""
        return pat.patterned_jobs(self.jobs)

    @cached_property
    def query_jobs_once(self) -> DataFrame:
        """The unified QUERY jobs' analysis columns and patterns, computed once
        and written to the checkpoint folder, for jobs that read them several
        times; the log is then scanned once and the regex chain runs once."""
        return saved(pat.normalised_jobs(self.jobs).select(
            "job_id", "pattern_id", "pattern", "user_email", "creation_time", "start_time",
            "end_time", "state", "statement_type", "priority", "error_result", "cache_hit",
            "total_bytes_processed", "total_bytes_billed", "total_slot_ms",
            "referenced_tables", "destination_table"))

    @cached_property
    def patterned_once(self) -> DataFrame:
        """Those of ``query_jobs_once`` that have a pattern."""
        return pat.having_pattern(self.query_jobs_once)

    @cached_property
    def patterns(self) -> DataFrame:
        return pat.query_patterns(self.patterned)

    @cached_property
    def table_snapshots(self) -> DataFrame:
        return self.table("table_snapshots")

    @cached_property
    def column_snapshots(self) -> DataFrame:
        return self.table("column_snapshots")

    @cached_property
    def current_tables(self) -> DataFrame:
        return unify.current_tables(self.table_snapshots)

    @cached_property
    def current_columns(self) -> DataFrame:
        return unify.current_columns(self.table_snapshots, self.column_snapshots)

    @cached_property
    def extract_runs(self) -> DataFrame:
        return self.table("extract_runs")

    @cached_property
    def logs_runs(self) -> DataFrame:
        return self.extract_runs.where(F.col("module") == "logs")
