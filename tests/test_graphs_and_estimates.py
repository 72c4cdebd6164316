"""Graph and estimate jobs checked against brute-force computations."""

from __future__ import annotations

import math
from collections import defaultdict

import numpy as np
import pytest

from slotscope.operators import lineage
from slotscope.plans import costs, workload
from slotscope.plans.inputs import Inputs


def test_paths_are_extended_as_numbers(spark, monkeypatch):
    edges = spark.createDataFrame([("a", "b"), ("b", "c"), ("c", "a"), ("c", "c")], "source string, target string")
    frame, kept = type(edges), []
    checkpoint = frame.checkpoint
    monkeypatch.setattr(frame, "checkpoint", lambda df, *args: kept.append(df.schema) or checkpoint(df, *args))
    found = {(r["ancestor"], r["descendant"]): r["min_hops"] for r in lineage.transitive_closure(edges).collect()}
    assert found == {("a", "b"): 1, ("b", "c"): 1, ("c", "a"): 1, ("a", "c"): 2, ("b", "a"): 2, ("c", "b"): 2}
    pairs = [schema for schema in kept if "min_hops" in schema.names]
    assert pairs and not any(f.dataType.typeName() == "string" for schema in pairs for f in schema)


def shingle_set(p, w=5):
    if len(p) <= w:
        return {p}
    return {p[i:i + w] for i in range(len(p) - w + 1)}


def test_exact_percentiles_match_sorting(spark, sf001):
    from slotscope.operators.timeline import runtimes
    rt = runtimes(Inputs(spark, sf001).patterned).select("pattern_id", "runtime_ms").collect()
    vals = defaultdict(list)
    for r in rt:
        vals[r.pattern_id].append(r.runtime_ms)
    got = {r.pattern_id: r for r in costs.pattern_runtime_percentiles(spark, sf001).collect()}
    for pid, v in vals.items():
        v.sort()
        n = len(v)
        assert got[pid].p50_ms == v[math.ceil(0.5 * n) - 1]
        assert got[pid].p99_ms == v[max(1, -(-99 * n // 100)) - 1]
        assert got[pid].max_ms == v[-1]


def test_cost_shares_add_up_to_the_workload(spark, odd):
    from pyspark.sql import functions as F
    shares = workload.table_cost_share(spark, odd).agg(F.sum("bytes_share")).first()[0]
    jobs = Inputs(spark, odd).query_jobs.where(
        F.size(F.filter("referenced_tables", lambda t: t.isNotNull())) > 0)
    total = jobs.agg(F.sum("total_bytes_processed")).first()[0]
    assert math.isclose(shares, total, rel_tol=1e-9)
