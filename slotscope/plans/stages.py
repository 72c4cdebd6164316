"""The advisor's stages: extract, archive, land, load, unify, analyse and
recommend, each a Spark job over tables in one warehouse folder.

Every stage writes its result as Parquet below the warehouse folder and later
stages read those tables, so a stage's output survives lost executors and a
restarted run can skip finished stages.
"""

from __future__ import annotations

import time
from collections.abc import Mapping
from dataclasses import dataclass, field
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotscope import schemas
from slotscope.functions.sqltext import pattern_id, sql_pattern
from slotscope.operators import patterns as pat
from slotscope.operators import quality, recommend, unify, usage
from slotscope.operators.catalog import SNAP_KEY
from slotscope.session import new_work_dir
from slotscope.sources import landing
from slotscope.sources.tables import rename_columns

SCRIPTS_DIR = Path(__file__).parent / "scripts"
SQL_MODES = ("input", "output")


@dataclass
class Warehouse:
    """Folder layout of one advisor deployment."""

    root: str
    landing_jobs: str = field(init=False)
    landing_catalog: str = field(init=False)
    history_jobs: str = field(init=False)
    history_catalog: str = field(init=False)
    landing_source_catalog: str = field(init=False)
    history_source_catalog: str = field(init=False)

    def __post_init__(self):
        self.root = self.root.rstrip("/")
        self.landing_jobs = f"{self.root}/landing/jobs"
        self.landing_catalog = f"{self.root}/landing/catalog"
        self.history_jobs = f"{self.root}/history/jobs"
        self.history_catalog = f"{self.root}/history/catalog"
        self.landing_source_catalog = f"{self.root}/landing/source_catalog"
        self.history_source_catalog = f"{self.root}/history/source_catalog"

    def table(self, name: str) -> str:
        return f"{self.root}/tables/{name}"


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Replace the table at ``path`` with ``df`` and return a reader of it."""
    df.write.mode("overwrite").option("compression", landing.COMPRESSION).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def store(df: DataFrame, name: str, warehouse: str | None = None) -> DataFrame:
    """Replace the table ``name`` of a warehouse folder with ``df`` and return a
    reader of it. Without a warehouse the table gets a fresh folder."""
    return write_table(df, Warehouse(warehouse or new_work_dir(df.sparkSession, name)).table(name))


# ---- extraction -----------------------------------------------------------

def extract_job_window(jobs: DataFrame, start, end, stored: bool = False) -> DataFrame:
    """Unified jobs created in the half-open window [start, end).

    The newest row of a job decides whether it lies in the window, so the window
    is applied after unification. ``stored`` says that ``jobs`` is a plain scan of
    Parquet files; otherwise whole rows are shuffled once.
    """
    in_window = (F.col("creation_time") >= start) & (F.col("creation_time") < end)
    unified = unify.unify_stored_jobs(jobs) if stored else unify.unify_jobs(jobs)
    return unified.where(in_window).select(*schemas.JOB_COLUMNS)


def extract_jobs(spark: SparkSession, wh: Warehouse, jobs: DataFrame, run_id: str,
                 start, end, stored: bool = False) -> DataFrame:
    """Archive the earlier landing, then land the window's jobs as run ``run_id``;
    see :func:`extract_job_window` for ``stored``."""
    archive_jobs(spark, wh)
    extract = extract_job_window(jobs, start, end, stored)
    landing.land_extract(extract, wh.landing_jobs, run_id)
    return landing.read_landed(spark, wh.landing_jobs, schemas.JOB_EXTRACT, run_id)


def archive_jobs(spark: SparkSession, wh: Warehouse) -> None:
    landing.archive_extracts(spark, wh.landing_jobs, wh.history_jobs, schemas.JOB_EXTRACT)


def archive_catalog(spark: SparkSession, wh: Warehouse) -> None:
    for kind, schema in (("tables", schemas.TABLE_SNAPSHOTS), ("columns", schemas.COLUMN_SNAPSHOTS)):
        landing.archive_extracts(spark, f"{wh.landing_catalog}/{kind}",
                                 f"{wh.history_catalog}/{kind}", schema)


def extract_catalog(spark: SparkSession, wh: Warehouse, table_snapshots: DataFrame,
                    column_snapshots: DataFrame, run_id: str) -> tuple[DataFrame, DataFrame]:
    """Archive the earlier catalog landing, then land catalog run ``run_id``'s
    table and column rows, each de-duplicated."""
    archive_catalog(spark, wh)
    tables = table_snapshots.where(F.col("snapshot_run_id") == run_id).dropDuplicates(SNAP_KEY)
    cols = column_snapshots.where(F.col("snapshot_run_id") == run_id).dropDuplicates(
        SNAP_KEY + ["column_name"])
    landing.land_extract(tables, f"{wh.landing_catalog}/tables", run_id)
    landing.land_extract(cols, f"{wh.landing_catalog}/columns", run_id)
    return (landing.read_landed(spark, f"{wh.landing_catalog}/tables", schemas.TABLE_SNAPSHOTS, run_id),
            landing.read_landed(spark, f"{wh.landing_catalog}/columns", schemas.COLUMN_SNAPSHOTS,
                                run_id))


def land_source_catalog(spark: SparkSession, wh: Warehouse, catalog: DataFrame, run_id: str) -> DataFrame:
    """Archive the earlier landing, then land ``catalog`` as run ``run_id``."""
    landing.archive_extracts(spark, wh.landing_source_catalog, wh.history_source_catalog, schemas.SOURCE_CATALOG)
    landing.land_extract(catalog, wh.landing_source_catalog, run_id)
    return landing.read_landed(spark, wh.landing_source_catalog, schemas.SOURCE_CATALOG, run_id).drop("run_id")


def import_jobs(spark: SparkSession, wh: Warehouse, source: DataFrame, mapping: Mapping[str, str],
                run_id: str) -> DataFrame:
    """Land a job log with other column names as the extract ``run_id``; see :func:`rename_columns`.

    The mapping is checked first, so a wrong one leaves the landing as it is.
    """
    jobs = rename_columns(source, schemas.QUERY_JOBS, mapping, required=("job_id", "creation_time"))
    landing.archive_extracts(spark, wh.landing_jobs, wh.history_jobs, schemas.QUERY_JOBS)
    landing.land_extract(jobs, wh.landing_jobs, run_id)
    return landing.read_landed(spark, wh.landing_jobs, schemas.QUERY_JOBS, run_id).drop("run_id")


# ---- staging ---------------------------------------------------------------

def load_staging(spark: SparkSession, wh: Warehouse, jobs: DataFrame, logs_runs: DataFrame,
                 table_snapshots: DataFrame, column_snapshots: DataFrame) -> DataFrame:
    """Validate job rows into staging and quarantine; load catalog rows as they are."""
    valid, bad = quality.split_staging(jobs, logs_runs)
    staged = write_table(valid, wh.table("staging_jobs"))
    write_table(bad, wh.table("quarantine_jobs"))
    write_table(table_snapshots, wh.table("staging_tables"))
    write_table(column_snapshots, wh.table("staging_columns"))
    return staged


# ---- SQL stage -------------------------------------------------------------

def script_names(mode: str, scripts_dir: str | Path = SCRIPTS_DIR) -> list[str]:
    if mode not in SQL_MODES:
        raise ValueError(f"mode must be one of {SQL_MODES}, not {mode!r}")
    folder = Path(scripts_dir) / mode
    if not folder.is_dir():
        raise FileNotFoundError(f"no folder of SQL scripts at {folder}")
    return sorted(p.name for p in folder.glob("*.sql"))


def run_sql_stage(spark: SparkSession, wh: Warehouse, mode: str,
                  params: dict | None = None,
                  scripts_dir: str | Path = SCRIPTS_DIR) -> dict[str, DataFrame]:
    """Run the ``mode`` scripts of ``scripts_dir`` in name order. Each script is one Spark SQL
    query named ``NN_table.sql``; its result is written as ``table`` and
    registered under that name for later scripts. The first error stops the
    stage."""
    results: dict[str, DataFrame] = {}
    for name in script_names(mode, scripts_dir):
        text = (Path(scripts_dir) / mode / name).read_text()
        table = name[:-4].split("_", 1)[1]
        df = spark.sql(text, args=params or None)
        stored = write_table(df, wh.table(table))
        stored.createOrReplaceTempView(table)
        results[table] = stored
    return results


def run_sql_folder(spark: SparkSession, wh: Warehouse, folder: str, mode: str,
                   inputs: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Run all scripts of one folder, which may be any that Spark can open, in name order.

    Scripts are named and their results kept as in :func:`run_sql_stage`. They see the
    ``inputs`` by name. ``mode`` is input or output, and results are written below a
    folder of that name. The first error stops the stage.
    """
    if mode not in SQL_MODES:
        raise ValueError(f"mode must be one of {SQL_MODES}, not {mode!r}")
    for name, table in inputs.items():
        table.createOrReplaceTempView(name)
    results: dict[str, DataFrame] = {}
    for name in landing.names_in(spark, folder):
        if name.endswith(".sql"):
            table = name[:-4].split("_", 1)[1]
            text = landing.read_text_file(spark, f"{folder.rstrip('/')}/{name}")
            results[table] = write_table(spark.sql(text), wh.table(f"{mode}/{table}"))
            results[table].createOrReplaceTempView(table)
    return results


def register_staging(spark: SparkSession, wh: Warehouse) -> None:
    for name in ("staging_jobs", "staging_tables", "staging_columns"):
        spark.read.parquet(wh.table(name)).createOrReplaceTempView(name)


# ---- analysis ---------------------------------------------------------------

def analyse(spark: SparkSession, wh: Warehouse, unified: DataFrame, table_snapshots: DataFrame,
            column_snapshots: DataFrame) -> dict[str, DataFrame]:
    """Write the pattern, table-usage and filter-usage tables.

    Patterned jobs are written once, so the regex chain runs once and the
    three tables are built from the same jobs.
    """
    # Every QUERY job's pattern is written first and filtered when read back,
    # so the regex chain runs once per job (a filter on a computed column
    # would otherwise be pushed into the projection and evaluate it again).
    # The raw text stays in the unified table alone.
    normalised = write_table(
        unify.query_only(unified).withColumn("pattern", sql_pattern("query")).drop("query"),
        wh.table("normalised_jobs"))
    patterned = (normalised.where(F.col("pattern").isNotNull() & (F.col("pattern") != ""))
                 .withColumn("pattern_id", pattern_id("pattern")))
    current_t = unify.current_tables(table_snapshots)
    current_c = unify.current_columns(table_snapshots, column_snapshots)
    out = {
        "query_patterns": write_table(pat.query_patterns(patterned), wh.table("query_patterns")),
        "table_usage": write_table(usage.table_usage(unify.query_only(unified), current_t),
                                   wh.table("table_usage")),
        "filter_column_usage": write_table(usage.filter_column_usage(patterned, current_c),
                                           wh.table("filter_column_usage")),
    }
    return out


def recommend_from(spark: SparkSession, wh: Warehouse, analysis: dict[str, DataFrame],
                   table_snapshots: DataFrame, min_share: float = 0.01) -> DataFrame:
    recs = recommend.build_recommendations(
        analysis["query_patterns"], analysis["table_usage"], analysis["filter_column_usage"],
        unify.current_tables(table_snapshots), min_share)
    return write_table(recs, wh.table("recommendations"))


# ---- run log -----------------------------------------------------------------

class RunLog:
    """Lines of one run's log in the advisor's log format."""

    def __init__(self, started: float):
        self.lines = [f"Pipeline Execution Log - {_fmt(started)}"]

    def log(self, level: str, message: str) -> None:
        self.lines.append(f"[{_fmt(time.time())}] [{level}] {message}")

    def text(self) -> str:
        return "\n".join(self.lines) + "\n"


def _fmt(t: float) -> str:
    return time.strftime("%Y-%m-%d %H:%M:%S", time.gmtime(t))
