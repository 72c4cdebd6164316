"""Catalog jobs: current tables and columns, history, drift and growth."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from slotscope.operators import catalog as cat
from slotscope.operators import definitions
from slotscope.plans import stages
from slotscope.plans.inputs import Inputs
from slotscope.session import new_work_dir


def catalog_table_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    i = Inputs(spark, tables_dir)
    return cat.catalog_table_list(i.table_snapshots, i.column_snapshots)


def catalog_column_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    i = Inputs(spark, tables_dir)
    return cat.catalog_column_list(i.table_snapshots, i.column_snapshots)


def catalog_scd_history(spark: SparkSession, tables_dir: str, warehouse: str | None = None) -> DataFrame:
    """Write the table catalog_history: one row per version of a table's definition.

    Snapshots are kept by catalog run in the table catalog_snapshots, so a later
    call with only newer runs extends the history in the same warehouse.
    """
    wh = stages.Warehouse(warehouse or new_work_dir(spark, "catalog_history"))
    snapshots = Inputs(spark, tables_dir).table_snapshots
    (snapshots.repartition("snapshot_run_id").write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("snapshot_run_id").parquet(wh.table("catalog_snapshots")))
    kept = spark.read.schema(snapshots.schema).parquet(wh.table("catalog_snapshots"))
    return stages.write_table(cat.catalog_scd_history(kept), wh.table("catalog_history"))


def schema_drift_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cat.schema_drift_report(Inputs(spark, tables_dir).column_snapshots)


def table_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cat.table_growth(Inputs(spark, tables_dir).table_snapshots)


def view_dependencies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cat.view_dependencies(Inputs(spark, tables_dir).table_snapshots)


def definition_change_effect(spark: SparkSession, tables_dir: str, days: int = 7) -> DataFrame:
    """Queries on each table before and after its definition changed."""
    i = Inputs(spark, tables_dir)
    return definitions.definition_change_effect(i.query_jobs, i.table_snapshots, days)
