"""Plan properties: every job stays inside the JVM (no Python UDF), and
filters and projections reach the Parquet scan."""

from __future__ import annotations

import importlib
import inspect
import pkgutil

import pytest
from pyspark.sql import functions as F

import slotscope
import slotscope.plans
from slotscope import schemas
from slotscope.operators import catalog, usage
from slotscope.plans import stages
from slotscope.plans.inputs import Inputs
from slotscope.plans.workload import recommendations_of

# Jobs whose plans can be built without writing anything.
READ_ONLY_MODULES = ["workload", "costs", "checks", "catalog", "runs"]


def read_only_jobs():
    out = []
    for name in READ_ONLY_MODULES:
        mod = importlib.import_module(f"slotscope.plans.{name}")
        for fn_name, fn in inspect.getmembers(mod, inspect.isfunction):
            sig = inspect.signature(fn).parameters
            params = list(sig)
            rest_defaulted = all(p.default is not inspect.Parameter.empty for p in list(sig.values())[2:])
            if fn.__module__ == mod.__name__ and params[:2] == ["spark", "tables_dir"] \
                    and rest_defaulted and "warehouse" not in sig:
                out.append((name, fn_name))
    return out


@pytest.mark.parametrize("module,name", read_only_jobs())
def test_plan_stays_in_the_jvm_without_pairing_joins(spark, sf0001, module, name):
    fn = getattr(importlib.import_module(f"slotscope.plans.{module}"), name)
    check_plan(fn(spark, sf0001))


def check_plan(rows):
    plan = rows._jdf.queryExecution().executedPlan().toString()
    for marker in ("PythonUDF", "BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas"):
        assert marker not in plan
    # Every join is an equi-join; no job pairs all rows of two inputs.
    for marker in ("CartesianProduct", "BroadcastNestedLoopJoin"):
        assert marker not in plan


def test_time_range_filter_and_pruning_reach_the_scan(spark, sf0001):
    from slotscope.plans import pipeline
    df = pipeline.job_log_time_range(spark, sf0001, "2026-10-01T00:00:00Z",
                                     "2026-10-08T00:00:00Z").select("job_id")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(creation_time), GreaterThanOrEqual(creation_time" in plan
    assert "ReadSchema: struct<job_id:string,creation_time:timestamp>" in plan


def test_unify_dedups_before_the_shuffle(spark, sf0001):
    plan = Inputs(spark, sf0001).unified._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan


def test_job_extraction_shuffles_the_log_once(spark):
    jobs = spark.createDataFrame([], schemas.QUERY_JOBS)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as with many jobs in the window
    try:
        window = stages.extract_job_window(jobs, F.lit("2026-10-01").cast("timestamp"), F.lit("2026-10-02").cast("timestamp"))
        plan = window._jdf.queryExecution().sparkPlan().toString()
        full = window._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "Join" not in plan and full.count("Exchange hashpartitioning") == 1


def test_filters_are_read_from_patterns_after_counting_their_jobs(spark):
    ref = [("p", "d", "t")]
    jobs = spark.createDataFrame(
        [("j1", "x", "select a from t where b = ?", 5, ref), ("j2", "x", "select a from t where b = ?", 7, ref),
         ("j3", "y", "select a from t", 9, ref)],
        "job_id string, pattern_id string, pattern string, total_bytes_processed bigint, "
        "referenced_tables array<struct<project_id:string,dataset_id:string,table_id:string>>")
    columns = spark.createDataFrame([("p", "d", "t", "B"), ("p", "d", "t", "a")],
                                    "project_id string, dataset_id string, table_name string, column_name string")
    found = usage.filter_column_usage(jobs, columns)
    assert [tuple(r) for r in found.collect()] == [("p", "d", "t", "B", 2, 12)]
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("regexp_extract_all") == 1
    grouping = next(line for line in plan.splitlines() if "Aggregate [pattern_id" in line)
    below = plan[plan.index(grouping) + len(grouping):]
    assert "regexp_extract_all" not in below + grouping[:grouping.index("], [")]


def test_modules_import_without_entry_or_checks():
    for mod in pkgutil.walk_packages(slotscope.__path__ if hasattr(slotscope, "__path__") else [],
                                     prefix="slotscope."):
        importlib.import_module(mod.name)



