"""Landing, history, staging, relational round trips, the SQL stage and the
resumable full run."""

from __future__ import annotations

import json
import tempfile
import time

import pytest
from pyspark.sql import functions as F

from frames import assert_same, spark_rows
from slotscope import schemas
from slotscope.operators import quality, unify
from slotscope.plans import catalog, checks, pipeline, runs, stages, workload
from slotscope.plans.inputs import Inputs
from slotscope.sources import landing
from slotscope.sources.tables import read_source


def fresh(prefix: str) -> str:
    return tempfile.mkdtemp(prefix=f"slotscope-{prefix}-")


def test_archive_is_idempotent_and_complete(spark, sf0001):
    out = pipeline.archive_landed_extracts(spark, sf0001, warehouse=fresh("arch"))
    jobs = Inputs(spark, sf0001).jobs
    expected = jobs.groupBy(F.col("extract_run_id").alias("run_id")).agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_distinct("job_id").alias("n_jobs"))
    cols = ["run_id", "n_rows", "n_jobs"]
    assert_same(spark_rows(out, cols), spark_rows(expected, cols))


def test_archiving_a_missing_landing_is_a_noop(spark):
    root = fresh("noop")
    assert landing.archive_extracts(spark, f"{root}/absent", f"{root}/history",
                                    schemas.JOB_EXTRACT) is False
    assert not landing.path_exists(spark, f"{root}/history")


def test_only_changed_runs_are_archived_again(spark, sf0001):
    root = fresh("changed")
    jobs = Inputs(spark, sf0001).jobs.select(*schemas.JOB_COLUMNS).limit(5)
    for run in ("20260901_000000", "20260902_000000"):
        landing.land_extract(jobs, f"{root}/landing", run)
    time.sleep(0.01)
    assert landing.archive_extracts(spark, f"{root}/landing", f"{root}/history", schemas.JOB_EXTRACT)
    before = landing.newest_files(spark, f"{root}/history")
    assert not landing.archive_extracts(spark, f"{root}/landing", f"{root}/history", schemas.JOB_EXTRACT)
    time.sleep(0.01)
    landing.land_extract(jobs, f"{root}/landing", "20260902_000000")
    assert landing.archive_extracts(spark, f"{root}/landing", f"{root}/history", schemas.JOB_EXTRACT)
    after = landing.newest_files(spark, f"{root}/history")
    assert after["20260901_000000"] == before["20260901_000000"]
    assert after["20260902_000000"] > before["20260902_000000"]


@pytest.mark.parametrize("job,tables", [
    (workload.unify_job_batches, ["unified_jobs"]), (workload.unify_catalog, ["unified_catalog"]),
    (workload.build_recommendations, ["recommendations"]), (checks.quarantine_invalid_jobs, ["invalid_jobs"]),
    (runs.parse_run_log, ["run_log"]), (runs.summarize_advisor_runs, ["run_log", "run_summaries"]),
    (runs.run_log_quarantine, ["unparsed_log_lines"]), (catalog.catalog_scd_history, ["catalog_history"])])
def test_jobs_write_their_tables_and_replace_them(spark, odd, job, tables):
    root = fresh("tables")
    counts = []
    for _ in range(2):
        returned = job(spark, odd, warehouse=root)
        counts.append([spark.read.parquet(f"{root}/tables/{t}").count() for t in tables])
        assert returned.count() == counts[-1][-1] > 0
    assert counts[0] == counts[1]


def test_history_is_extended_by_later_runs(spark, sf0001):
    snapshots = Inputs(spark, sf0001).table_snapshots
    latest = snapshots.agg(F.max("snapshot_run_id")).first()[0]
    root, parts = fresh("history"), fresh("parts")
    for name, part in (("early", F.col("snapshot_run_id") < latest), ("late", F.col("snapshot_run_id") == latest)):
        snapshots.where(part).write.parquet(f"{parts}/{name}/table_snapshots.parquet")
        extended = catalog.catalog_scd_history(spark, f"{parts}/{name}", warehouse=root)
    whole = catalog.catalog_scd_history(spark, sf0001)
    cols = ["project_id", "dataset_id", "table_name", "valid_from", "valid_to"]
    assert_same(spark_rows(extended, cols), spark_rows(whole, cols))


def test_landing_a_run_replaces_only_that_run(spark, sf0001):
    jobs = Inputs(spark, sf0001).jobs
    runs = [r[0] for r in jobs.select("extract_run_id").distinct().orderBy("extract_run_id").limit(2).collect()]
    root = fresh("land")
    schema = schemas.StructType([f for f in schemas.QUERY_JOBS.fields if f.name != "extract_run_id"])
    for r in runs:
        landing.land_extract(jobs.where(F.col("extract_run_id") == r).drop("extract_run_id"), root, r)
    first_count = jobs.where(F.col("extract_run_id") == runs[0]).count()
    landing.land_extract(jobs.where(F.lit(False)).drop("extract_run_id"), root, runs[1])
    back = landing.read_landed(spark, root, schema)
    assert back.where(F.col("run_id") == runs[0]).count() == first_count
    assert back.where(F.col("run_id") == runs[1]).count() == 0


def test_land_extract_partition_round_trip(spark, sf0001):
    jobs = Inputs(spark, sf0001).jobs
    run = jobs.agg(F.max("extract_run_id")).first()[0]
    back = pipeline.land_extract_partition(spark, sf0001, run, warehouse=fresh("lep"))
    cols = [c for c in back.columns if c != "run_id"]
    expected = jobs.where(F.col("extract_run_id") == run)
    assert_same(spark_rows(back, cols), spark_rows(expected, cols))


def test_extract_window_is_half_open(spark, sf0001):
    jobs = Inputs(spark, sf0001).jobs
    s, m, e = "2026-09-01T00:00:00Z", "2026-10-01T00:00:00Z", "2026-11-02T00:00:00Z"
    a = pipeline.extract_job_log_window(spark, sf0001, "20261001_000000", s, m, fresh("w1"))
    b = pipeline.extract_job_log_window(spark, sf0001, "20261102_000000", m, e, fresh("w2"))
    assert a.count() + b.count() == jobs.select("job_id").distinct().count()
    assert a.join(b, "job_id").count() == 0


def test_staging_splits_rows_and_quarantine_reasons(spark, odd):
    i = Inputs(spark, odd)
    valid, bad = quality.split_staging(i.jobs, i.logs_runs)
    assert valid.count() + bad.count() == i.jobs.count()
    flagged = checks.quarantine_invalid_jobs(spark, odd).where(
        F.col("reason").isin(quality.STAGING_CHECKS)).select("job_id", "extract_run_id").distinct()
    assert bad.select("job_id", "extract_run_id").distinct().count() == flagged.count()


def test_relational_round_trip_keeps_rows_and_json(spark, sf0001):
    back = pipeline.load_relational_table(spark, sf0001)
    jobs = Inputs(spark, sf0001).jobs
    assert back.count() == jobs.count()
    flat = [c for c in jobs.columns if c not in schemas.NESTED_JOB_COLUMNS]
    assert_same(spark_rows(back, flat), spark_rows(jobs, flat))
    # Derby cannot compare CLOB columns, so the JSON columns are checked here.
    rows = back.select("job_id", "extract_run_id", "referenced_tables", "labels").collect()
    row = next(r for r in rows if r.referenced_tables is not None)
    orig = jobs.where((F.col("job_id") == row.job_id)
                      & (F.col("extract_run_id") == row.extract_run_id)).first()
    assert json.loads(row.referenced_tables) == [r.asDict() for r in orig.referenced_tables]
    assert not any(r.labels == "null" for r in rows)
    assert sum(r.labels is None for r in rows) == jobs.where(F.col("labels").isNull()).count()


@pytest.mark.parametrize("n", [1, 7, 64])
def test_parallel_relational_read_returns_every_row(spark, sf0001, n):
    back = pipeline.read_loaded_table(spark, sf0001, n)
    jobs = Inputs(spark, sf0001).jobs.drop(*schemas.NESTED_JOB_COLUMNS)
    assert_same(spark_rows(back, jobs.columns), spark_rows(jobs, jobs.columns))


def test_sql_stage_runs_both_modes_and_rejects_others(spark, sf0001):
    report = pipeline.run_sql_script_stage(spark, sf0001, warehouse=fresh("sql")).collect()
    assert [(r.mode, r.table_name) for r in report] == [
        ("input", "unified_jobs"), ("input", "unified_catalog"),
        ("output", "project_cost"), ("output", "table_reads"), ("output", "unread_tables")]
    unified = [r for r in report if r.table_name == "unified_jobs"][0]
    assert unified.n_rows == Inputs(spark, sf0001).unified.count()
    with pytest.raises(ValueError):
        stages.script_names("other")


def test_own_scripts_run_instead_of_the_library_s(spark, sf0001, tmp_path):
    for mode, name, text in [("input", "01_days.sql", "SELECT DISTINCT to_date(creation_time) AS day FROM staging_jobs"),
                             ("output", "01_day_count.sql", "SELECT count(*) AS n FROM days")]:
        (tmp_path / mode).mkdir()
        (tmp_path / mode / name).write_text(text)
    report = pipeline.run_sql_script_stage(spark, sf0001, fresh("own"), scripts_dir=str(tmp_path)).collect()
    days = Inputs(spark, sf0001).jobs.select(F.to_date("creation_time")).distinct().count()
    assert [(r.mode, r.table_name, r.n_rows) for r in report] == [("input", "days", days), ("output", "day_count", 1)]
    with pytest.raises(FileNotFoundError):
        stages.script_names("input", tmp_path / "absent")


def test_sources_with_other_column_names(spark, tmp_path):
    # A job log and a catalog made up for the test.
    (tmp_path / "log.json").write_text(
        '{"id": "j1", "created": "2026-10-01T05:00:00Z", "user_email": "u@x", "bytes": "12"}\n'
        '{"id": "j2", "created": "2026-10-03T05:00:00Z", "user_email": null}\n')
    mapping = {"job_id": "id", "creation_time": "created", "extract_run_id": "'20261002_000000'",
               "total_bytes_billed": "bytes"}
    log = read_source(spark, "query_jobs", "json", mapping, path=str(tmp_path / "log.json"))
    assert log.columns == schemas.QUERY_JOBS.names
    landed = stages.extract_jobs(spark, stages.Warehouse(fresh("mapped")), log, "20261002_000000",
                                 F.lit("2026-10-01").cast("timestamp"), F.lit("2026-10-02").cast("timestamp"))
    assert [(r.job_id, r.user_email, r.total_bytes_billed, r.query) for r in landed.collect()] == [("j1", "u@x", 12, None)]
    with pytest.raises(ValueError, match="creation_time"):
        read_source(spark, "query_jobs", "json", {"job_id": "id", "extract_run_id": "'r'"}, path=str(tmp_path / "log.json"))
    with pytest.raises(ValueError, match="jobid"):
        read_source(spark, "query_jobs", "json", mapping | {"jobid": "id"}, path=str(tmp_path / "log.json"))
    (tmp_path / "tables.csv").write_text("run,project_id,dataset_id,name\nr1,p,d,t\n")
    tables = read_source(spark, "table_snapshots", "csv", {"snapshot_run_id": "run", "table_name": "name"},
                         path=str(tmp_path / "tables.csv"), header="true")
    assert [(r.snapshot_run_id, r.table_name, r.row_count) for r in tables.collect()] == [("r1", "t", None)]


def test_newest_rows_of_stored_logs_are_found_by_their_places(spark, tmp_path):
    # A job log made up for the test: three files, null and repeated keys, more rows than one bitmap marks.
    n = F.col("id")
    made = {"job_id": F.when(n % 101 > 0, F.concat(F.lit("j"), n % 30_011)), "extract_run_id": F.when(n % 7 > 0, (n % 5).cast("string")),
            "creation_time": F.timestamp_seconds(n), "query": F.concat(F.lit("SELECT "), n % 5, F.lit(" -- "), n % 30_011)}
    fields = [made.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in schemas.QUERY_JOBS.fields]
    spark.range(0, 120_000, 1, 3).select(fields).write.parquet(str(tmp_path / "log"))
    log = spark.read.schema(schemas.QUERY_JOBS).parquet(str(tmp_path / "log"))
    found, expected = unify.unify_stored_jobs(log), unify.unify_jobs(log)
    assert found.columns == expected.columns
    key = ["job_id", "extract_run_id"]
    assert found.count() == expected.count() == 30_012
    assert found.select(key).exceptAll(expected.select(key)).count() == 0
    assert unify.unify_stored_jobs(log.limit(0).where("false")).count() == 0
    extract = stages.extract_job_window(log, F.timestamp_seconds(F.lit(0)), F.timestamp_seconds(F.lit(10**6)), stored=True)
    plan = extract._jdf.queryExecution().optimizedPlan().toString()
    ranked = [line for line in plan[plan.index("Window ["):].split("\n") if "Project [" in line]
    assert ranked and not any("query#" in line for line in ranked)


def test_runs_get_few_files_however_their_rows_lie(spark, tmp_path):
    rows = spark.range(0, 8_000, 1, 8).withColumn("run_id", F.concat(F.lit("r"), F.floor(F.col("id") / 500)))
    scattered = rows.withColumn("run_id", F.concat(F.lit("r"), F.col("id") % 16))
    assert landing.lies_together(rows, "run_id") and not landing.lies_together(scattered, "run_id")
    for name, df in (("rows", rows), ("scattered", scattered)):
        path = str(tmp_path / name)
        landing.write_partitioned(df, path, "run_id")
        back = spark.read.parquet(path)
        assert back.count() == 8_000 and len(back.inputFiles()) == 16
