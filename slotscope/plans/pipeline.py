"""Storage and pipeline jobs: extraction windows, landing, history, staging,
relational loads, the SQL stage and the whole advisor run.

Writing jobs take a fresh folder below the shared checkpoint folder (see
:func:`slotscope.session.new_work_dir`) unless a warehouse folder is given.
"""

from __future__ import annotations

import time
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotscope import schemas
from slotscope.operators import catalog as cat
from slotscope.operators import unify
from slotscope.plans import stages
from slotscope.plans.inputs import Inputs
from slotscope.session import new_work_dir
from slotscope.sources import jdbc, landing
from slotscope.sources.datasets import datasets_in, source_catalog

DERBY_DRIVER = "org.apache.derby.iapi.jdbc.AutoloadedDriver"


def _span(jobs: DataFrame):
    """[first creation_time, last creation_time + 1 microsecond) as columns."""
    start = jobs.agg(F.min("creation_time")).scalar()
    end = jobs.agg(F.max("creation_time") + F.expr("INTERVAL 1 MICROSECOND")).scalar()
    return start, end


def _ts(value):
    return F.lit(value).cast("timestamp") if value is not None else None


def job_log_time_range(spark: SparkSession, tables_dir: str, start=None, end=None) -> DataFrame:
    """Raw landed job rows created in [start, end), copies and versions kept.
    Without bounds the range is the log's whole span."""
    jobs = Inputs(spark, tables_dir).jobs
    s, e = _span(jobs)
    s = _ts(start) if start is not None else s
    e = _ts(end) if end is not None else e
    return jobs.where((F.col("creation_time") >= s) & (F.col("creation_time") < e))


def land_job_log(jobs: DataFrame, root: str) -> None:
    """Land raw job rows as one extract per extract_run_id, replacing only
    the runs present in ``jobs``."""
    landing.write_partitioned(jobs, root, "extract_run_id")


def read_job_log(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.schema(schemas.QUERY_JOBS).parquet(root).select(
        *[f.name for f in schemas.QUERY_JOBS.fields])


def extract_job_log_window(spark: SparkSession, tables_dir: str, run_id: str | None = None,
                           start=None, end=None, warehouse: str | None = None) -> DataFrame:
    """Land the unified jobs created in [start, end) as extraction run
    ``run_id`` (default: the window end as ``YYYYMMDD_HHMMSS``), archiving
    the earlier landing first. Returns the landed rows."""
    jobs = Inputs(spark, tables_dir).jobs
    s, e = _span(jobs)
    s = _ts(start) if start is not None else s
    e = _ts(end) if end is not None else e
    if run_id is None:
        run_id = spark.range(1).select(F.date_format(e, "yyyyMMdd_HHmmss")).first()[0]
    wh = stages.Warehouse(warehouse or new_work_dir(spark, "extract_job_log_window"))
    return stages.extract_jobs(spark, wh, jobs, run_id, s, e, stored=True)


def extract_catalog_snapshot(spark: SparkSession, tables_dir: str, run_id: str | None = None,
                             warehouse: str | None = None) -> DataFrame:
    """Land catalog run ``run_id`` (default: the latest) and list its tables
    with column counts."""
    i = Inputs(spark, tables_dir)
    if run_id is None:
        run_id = i.table_snapshots.agg(F.max("snapshot_run_id")).first()[0]
    wh = stages.Warehouse(warehouse or new_work_dir(spark, "extract_catalog_snapshot"))
    tables, cols = stages.extract_catalog(spark, wh, i.table_snapshots, i.column_snapshots, run_id)
    return cat.snapshot_of_run(tables, cols, run_id)


def archive_landed_extracts(spark: SparkSession, tables_dir: str,
                            warehouse: str | None = None) -> DataFrame:
    """Land every extraction run, archive the landing into history twice, and
    count the archived rows and jobs per run."""
    wh = stages.Warehouse(warehouse or new_work_dir(spark, "archive_landed_extracts"))
    jobs = Inputs(spark, tables_dir).jobs
    landing.write_partitioned(jobs.withColumnRenamed("extract_run_id", "run_id"), wh.landing_jobs, "run_id")
    history_schema = schemas.StructType([f for f in schemas.QUERY_JOBS.fields
                                         if f.name != "extract_run_id"])
    for _ in range(2):
        landing.archive_extracts(spark, wh.landing_jobs, wh.history_jobs, history_schema)
    history = landing.read_landed(spark, wh.history_jobs, history_schema)
    return history.groupBy("run_id").agg(F.count(F.lit(1)).alias("n_rows"),
                                         F.count_distinct("job_id").alias("n_jobs"))


def land_extract_partition(spark: SparkSession, tables_dir: str, run_id: str | None = None,
                           warehouse: str | None = None) -> DataFrame:
    """Land run ``run_id``'s job rows (default: the newest run) and read them back."""
    jobs = Inputs(spark, tables_dir).jobs
    if run_id is None:
        run_id = jobs.agg(F.max("extract_run_id")).first()[0]
    wh = stages.Warehouse(warehouse or new_work_dir(spark, "land_extract_partition"))
    rows = jobs.where(F.col("extract_run_id") == run_id).drop("extract_run_id")
    landing.land_extract(rows, wh.landing_jobs, run_id)
    schema = schemas.StructType([f for f in schemas.QUERY_JOBS.fields if f.name != "extract_run_id"])
    back = landing.read_landed(spark, wh.landing_jobs, schema, run_id)
    return back.select("run_id", *[f.name for f in schema.fields])


def load_staging_tables(spark: SparkSession, tables_dir: str,
                        warehouse: str | None = None) -> DataFrame:
    """Land the job log, read it back through the declared schema and load
    valid rows into staging, invalid rows into quarantine, and the catalog
    snapshots into their staging tables. Returns the staged job rows."""
    i = Inputs(spark, tables_dir)
    wh = stages.Warehouse(warehouse or new_work_dir(spark, "load_staging_tables"))
    land_job_log(i.jobs, wh.landing_jobs)
    landed = read_job_log(spark, wh.landing_jobs)
    staged = stages.load_staging(spark, wh, landed, i.logs_runs, i.table_snapshots,
                                 i.column_snapshots)
    return staged


def _derby_url(name: str) -> str:
    return f"jdbc:derby:memory:{name};create=true"


def load_relational_table(spark: SparkSession, tables_dir: str, url: str | None = None,
                          table: str = "QUERY_JOBS", mode: str = "overwrite",
                          properties: dict | None = None, num_partitions: int = 8) -> DataFrame:
    """Bulk-load the job log into a relational table with nested columns as
    JSON text, and read it back in parallel ranges of creation_time. Without a URL an in-process Derby database
    private to this session is used."""
    props = dict(properties or {})
    if url is None:
        url = _derby_url(f"slotscope_{uuid.uuid4().hex}")
        props.setdefault("driver", DERBY_DRIVER)
    jobs = Inputs(spark, tables_dir).jobs
    jdbc.load_table(jdbc.flatten_for_jdbc(jobs, schemas.NESTED_JOB_COLUMNS), url, table, mode, props)
    back = jdbc.read_table(spark, url, table, partition_column="creation_time",
                           num_partitions=num_partitions, properties=props)
    return back.toDF(*[c.lower() for c in back.columns])


def read_loaded_table(spark: SparkSession, tables_dir: str, num_partitions: int = 8,
                      url: str | None = None, table: str = "QUERY_JOBS_FLAT",
                      properties: dict | None = None) -> DataFrame:
    """Load the flat job columns into a relational table and read them back
    in ``num_partitions`` parallel ranges of creation_time."""
    if not 1 <= num_partitions <= 64:
        raise ValueError("num_partitions must be between 1 and 64")
    props = dict(properties or {})
    if url is None:
        url = _derby_url(f"slotscope_{uuid.uuid4().hex}")
        props.setdefault("driver", DERBY_DRIVER)
    jobs = Inputs(spark, tables_dir).jobs.drop(*schemas.NESTED_JOB_COLUMNS)
    jdbc.load_table(jobs, url, table, "overwrite", props)
    back = jdbc.read_table(spark, url, table, partition_column="creation_time",
                           num_partitions=num_partitions, properties=props)
    return back.toDF(*[c.lower() for c in back.columns])


def run_sql_script_stage(spark: SparkSession, tables_dir: str, warehouse: str | None = None,
                         params: dict | None = None, scripts_dir: str | None = None) -> DataFrame:
    """Stage the inputs, run the input scripts then the output scripts, and
    report each written table with its row count. ``scripts_dir`` holds the
    folders ``input`` and ``output``; without it the library's own scripts run."""
    i = Inputs(spark, tables_dir)
    wh = stages.Warehouse(warehouse or new_work_dir(spark, "run_sql_script_stage"))
    stages.write_table(i.jobs, wh.table("staging_jobs"))
    stages.write_table(i.table_snapshots, wh.table("staging_tables"))
    stages.write_table(i.column_snapshots, wh.table("staging_columns"))
    stages.register_staging(spark, wh)
    reports = []
    for mode in stages.SQL_MODES:
        for order, (table, df) in enumerate(stages.run_sql_stage(
                spark, wh, mode, params, scripts_dir or stages.SCRIPTS_DIR).items(), 1):
            reports.append(df.agg(F.count(F.lit(1)).alias("n_rows")).select(
                F.lit(mode).alias("mode"), F.lit(order).alias("script_order"),
                F.lit(table).alias("table_name"), "n_rows"))
    return reduce(DataFrame.unionByName, reports)


FULL_RUN_STEPS = [
    "Extract job history and catalog",
    "Load staging tables",
    "Build unified tables",
    "Analyse workload",
    "Build recommendations",
]


def advisor_full_run(spark: SparkSession, tables_dir: str, run_id: str | None = None,
                     warehouse: str | None = None, min_share: float = 0.01,
                     stop_after: int | None = None) -> DataFrame:
    """Run every stage once for run ``run_id`` and return the recommendations.

    Each finished stage leaves a marker with the seconds it took; a restart with the same run id and
    warehouse resumes at the first unfinished stage. ``stop_after`` ends the
    run after that many stages (to exercise a restart). The run's log, with
    one timing line per stage and a status line, is written to
    ``<warehouse>/logs/pipeline_execution_<run_id>.log``.
    """
    i = Inputs(spark, tables_dir)
    if run_id is None:
        run_id = time.strftime("%Y%m%d_%H%M%S", time.gmtime())
    wh = stages.Warehouse(warehouse or new_work_dir(spark, "advisor_full_run"))
    markers = f"{wh.root}/_steps/{run_id}"
    log = stages.RunLog(time.time())
    log.log("INFO", f"Starting pipeline execution, run {run_id}")
    n = len(FULL_RUN_STEPS)

    def extract():
        s, e = _span(i.jobs)
        stages.extract_jobs(spark, wh, i.jobs, run_id, s, e, stored=True)
        catalog_run = i.table_snapshots.agg(F.max("snapshot_run_id")).first()[0]
        stages.extract_catalog(spark, wh, i.table_snapshots, i.column_snapshots, catalog_run)
        stages.archive_jobs(spark, wh)
        stages.archive_catalog(spark, wh)

    def load():
        land_job_log(i.jobs, f"{wh.root}/landing/job_log")
        stages.load_staging(spark, wh, read_job_log(spark, f"{wh.root}/landing/job_log"),
                            i.logs_runs, i.table_snapshots, i.column_snapshots)

    def unify_all():
        # The unified table is built from every landed row, as the unification
        # job alone would; staging and quarantine are kept as their own tables.
        landed = read_job_log(spark, f"{wh.root}/landing/job_log")
        stages.write_table(unify.unify_stored_jobs(landed), wh.table("unified_jobs"))
        t = spark.read.schema(schemas.TABLE_SNAPSHOTS).parquet(wh.table("staging_tables"))
        c = spark.read.schema(schemas.COLUMN_SNAPSHOTS).parquet(wh.table("staging_columns"))
        stages.write_table(unify.unify_catalog(t, c), wh.table("unified_catalog"))

    def analyse():
        unified = spark.read.parquet(wh.table("unified_jobs"))
        t = spark.read.schema(schemas.TABLE_SNAPSHOTS).parquet(wh.table("staging_tables"))
        c = spark.read.schema(schemas.COLUMN_SNAPSHOTS).parquet(wh.table("staging_columns"))
        stages.analyse(spark, wh, unified, t, c)

    def recommend_step():
        t = spark.read.schema(schemas.TABLE_SNAPSHOTS).parquet(wh.table("staging_tables"))
        analysis = {name: spark.read.parquet(wh.table(name))
                    for name in ("query_patterns", "table_usage", "filter_column_usage")}
        stages.recommend_from(spark, wh, analysis, t, min_share)

    actions = [extract, load, unify_all, analyse, recommend_step]
    status_line = "Status: SUCCESS - All steps completed successfully"
    for step, (title, action) in enumerate(zip(FULL_RUN_STEPS, actions), 1):
        marker = f"{markers}/{step:02d}.done"
        log.log("INFO", f"STEP {step} of {n}: {title}")
        if landing.path_exists(spark, marker):
            seconds = landing.read_text_file(spark, marker).strip()
            log.log("INFO", "Finished in an earlier attempt, skipped")
            log.log("INFO", f"Step {step} completed in {seconds} seconds")
            continue
        if stop_after is not None and step > stop_after:
            status_line = None
            log.log("WARNING", f"Run stopped before step {step}")
            break
        began = time.time()
        try:
            action()
        except Exception as exc:
            log.log("ERROR", f"Step {step} failed with exit code 1")
            log.log("ERROR", f"Status: FAILURE - Pipeline failed at step {step}")
            landing.write_text_file(spark, f"{wh.root}/logs/pipeline_execution_{run_id}.log", log.text())
            raise RuntimeError(f"advisor run {run_id} failed at step {step}: {title}") from exc
        seconds = int(time.time() - began)
        log.log("INFO", f"Step {step} completed in {seconds} seconds")
        landing.write_text_file(spark, marker, f"{seconds}\n")
    if status_line:
        log.log("INFO", status_line)
    landing.write_text_file(spark, f"{wh.root}/logs/pipeline_execution_{run_id}.log", log.text())
    return spark.read.parquet(wh.table("recommendations")) if status_line else \
        spark.createDataFrame([], "rule string, subject string, impact bigint, rule_rank int")


def extract_source_catalog(spark: SparkSession, tables_dir: str, datasets: dict[str, str] | None = None,
                           source: str = "parquet", run_id: str | None = None, warehouse: str | None = None,
                           **options: str) -> DataFrame:
    """Land the columns and row counts of stored datasets as one catalog extract and return it.

    ``datasets`` maps names to paths, by default everything in ``tables_dir``;
    ``source`` and ``options`` tell Spark how they are stored.
    """
    wh = stages.Warehouse(warehouse or new_work_dir(spark, "extract_source_catalog"))
    found = source_catalog(spark, datasets or datasets_in(spark, tables_dir), source, **options)
    return stages.land_source_catalog(spark, wh, found, run_id or time.strftime("%Y%m%d_%H%M%S", time.gmtime()))


def run_custom_sql_scripts(spark: SparkSession, tables_dir: str, folder: str, mode: str = "output",
                           warehouse: str | None = None) -> DataFrame:
    """Run a folder of SQL scripts of one's own over ``unified_jobs`` and return the last one's table."""
    wh = stages.Warehouse(warehouse or new_work_dir(spark, "run_custom_sql_scripts"))
    tables = stages.run_sql_folder(spark, wh, folder, mode, {"unified_jobs": Inputs(spark, tables_dir).unified})
    if not tables:
        raise FileNotFoundError(f"no SQL scripts in {folder}")
    return list(tables.values())[-1]
