"""Catalogs of stored datasets, mapped job logs and scripts of one's own."""

from __future__ import annotations

import tempfile
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from slotscope import schemas
from slotscope.plans import pipeline, stages
from slotscope.sources import landing


def folder() -> str:
    return tempfile.mkdtemp(prefix="slotscope-test-")


def test_catalog_of_stored_datasets(spark):
    root, warehouse = folder(), folder()
    spark.createDataFrame([(1, [{"k": 1.5}]), (2, None), (2, None)], "Id long, Items array<struct<k:float>>") \
        .repartition(3).write.parquet(f"{root}/Sales.parquet")
    spark.createDataFrame([], "t timestamp_ntz").write.parquet(f"{root}/nothing.parquet")
    found = pipeline.extract_source_catalog(spark, root, run_id="1", warehouse=warehouse).collect()
    expected = {("sales", "id", 1, "bigint", 3), ("sales", "items", 2, "array<struct<k:float>>", 3),
                ("nothing", "t", 1, "timestamp_ntz", 0)}
    assert {tuple(r) for r in found} == expected
    Path(f"{root}/notes.parquet").write_text("not a dataset")
    with pytest.raises(Exception, match="notes"):
        pipeline.extract_source_catalog(spark, root, run_id="2", warehouse=warehouse)
    csv = folder()
    Path(f"{csv}/rows.csv").write_text("a,b\n1,x\n2,y\n")
    found = pipeline.extract_source_catalog(spark, csv, source="csv", header="true", run_id="3", warehouse=warehouse)
    assert {tuple(r) for r in found.collect()} == {("rows", "a", 1, "string", 2), ("rows", "b", 2, "string", 2)}
    kept = landing.read_landed(spark, stages.Warehouse(warehouse).history_source_catalog, schemas.SOURCE_CATALOG, "1")
    assert {tuple(r)[:5] for r in kept.collect()} == expected


def test_mapped_job_log_lands_whole_or_not_at_all(spark):
    wh = stages.Warehouse(folder())
    source = spark.createDataFrame([("j1", "2026-10-01 00:00:00", "7", "me"), ("j1", "2026-10-01 00:00:00", "7", "me")],
                                   "id string, made string, bytes string, user_email string")
    mapping = {"job_id": "id", "creation_time": "made", "total_bytes_processed": "bytes"}
    found = stages.import_jobs(spark, wh, source, mapping, "r1")
    assert found.schema == schemas.QUERY_JOBS and found.count() == 2
    row = found.first()
    # user_email has no mapping, so the source's column of that name is ignored.
    assert (row["job_id"], row["total_bytes_processed"], row["user_email"], row["labels"]) == ("j1", 7, None, None)
    for wrong in ({"job_id": "id"}, mapping | {"query": "text"}, mapping | {"sql": "id"}):
        with pytest.raises(ValueError):
            stages.import_jobs(spark, wh, source, wrong, "r2")
    assert landing.names_in(spark, wh.landing_jobs) == ["run_id=r1"]


def test_own_scripts_run_in_order_and_stop_at_the_first_error(spark, sf0001):
    scripts = folder()
    Path(f"{scripts}/01_failures.sql").write_text("SELECT project_id FROM unified_jobs WHERE error_result IS NOT NULL")
    Path(f"{scripts}/02_counts.sql").write_text("SELECT project_id, count(*) AS n FROM failures GROUP BY project_id")
    found = pipeline.run_custom_sql_scripts(spark, sf0001, scripts, "input")
    assert found.columns == ["project_id", "n"] and found.count() > 0
    with pytest.raises(ValueError, match="mode"):
        pipeline.run_custom_sql_scripts(spark, sf0001, scripts, "both")
    Path(f"{scripts}/01b_wrong.sql").write_text("SELECT missing FROM failures")
    warehouse = folder()
    with pytest.raises(Exception, match="missing"):
        pipeline.run_custom_sql_scripts(spark, sf0001, scripts, "output", warehouse)
    assert landing.names_in(spark, f"{warehouse}/tables/output") == ["failures"]


def test_run_landed_again_as_empty_is_empty_in_history(spark):
    root = folder()
    rows = spark.createDataFrame([("a",)], "job_id string").select(
        *[(F.col("job_id") if f.name == "job_id" else F.lit(None).cast(f.dataType)).alias(f.name) for f in schemas.JOB_EXTRACT])
    for run in ("r1", "r2"):
        landing.land_extract(rows, f"{root}/landing", run)
    landing.archive_extracts(spark, f"{root}/landing", f"{root}/history", schemas.JOB_EXTRACT)
    landing.land_extract(rows.limit(0), f"{root}/landing", "r1")
    assert landing.archive_extracts(spark, f"{root}/landing", f"{root}/history", schemas.JOB_EXTRACT)
    kept = landing.read_landed(spark, f"{root}/history", schemas.JOB_EXTRACT)
    assert [r["run_id"] for r in kept.collect()] == ["r2"]
