"""Learned jobs on held-out data, forecasts and anomalies against direct
computations, column lineage on hand-built rows, and the catalog history
against a brute-force rebuild."""

from __future__ import annotations

import datetime as dt
import math
from collections import defaultdict

import numpy as np

from slotscope import schemas
from slotscope.operators import columns
from slotscope.plans import catalog
from slotscope.plans.inputs import Inputs


def test_column_lineage_on_hand_built_jobs(spark):
    # Job rows and catalog columns made up for the test.
    from slotscope.operators.patterns import patterned_jobs
    both = {("a", "x"), ("total", "Y")}
    cases = [
        ("INSERT INTO `p.d.dst` (a, total) SELECT x, SUM(y) FROM `p.d.src` GROUP BY x", both),
        ("CREATE OR REPLACE TABLE `p.d.dst` AS SELECT x AS a, max(y) AS total, 'k' AS tag FROM `p.d.src`", both),
        ("INSERT INTO p.d.dst SELECT EXTRACT(DAY FROM x), COALESCE(y, ROUND(y, 2)) FROM p.d.src", both),
        ("INSERT INTO p.d.dst (a, total) SELECT x, 1 FROM p.d.src UNION ALL SELECT 2, f(g(1, y), 3) FROM p.d.src", both),
        ("INSERT INTO p.d.dst SELECT * FROM p.d.src", {("x", "x"), ("y", "Y")}),
        ("INSERT INTO p.d.dst SELECT * EXCEPT (x) FROM p.d.src", {("y", "Y")}),
        ("INSERT INTO p.d.dst (a) (SELECT x FROM p.d.src)", {("a", "x")}),
        ("CREATE TABLE p.d.dst AS (WITH s AS (SELECT 1 FROM p.d.src) SELECT x AS a FROM s)", {("a", "x")}),
        ("CREATE TABLE p.d.dst AS WITH s AS (SELECT y FROM p.d.src) SELECT x AS `a` FROM (SELECT * FROM s)",
         {("a", "x")}),
        ("CREATE TABLE p.d.dst AS (SELECT x AS a FROM p.d.src)", {("a", "x")}),
        ("CREATE TABLE p.d.dst AS (SELECT x AS a, (SELECT MAX(y) FROM p.d.src) AS total FROM p.d.src)", both),
        ("UPDATE p.d.dst SET a = s.x, total = IF(s.y > 1, s.y, 0) FROM p.d.src s WHERE s.x = 3", both),
        ("MERGE p.d.dst T USING p.d.src S ON T.a = S.x WHEN MATCHED THEN UPDATE SET T.total = "
         "CASE WHEN S.y > 0 THEN S.y END WHEN NOT MATCHED THEN INSERT (a, total) VALUES (S.x, MAX(S.y, 0))", both),
        ("MERGE p.d.dst T USING p.d.src S ON T.a = S.x WHEN NOT MATCHED THEN INSERT ROW", {("x", "x"), ("y", "Y")}),
        ("INSERT INTO p.d.dst VALUES (1, 2)", set()),
    ]
    t = dt.datetime(2026, 10, 1)
    ref = {"project_id": "p", "dataset_id": "d", "table_id": "src"}
    jobs = spark.createDataFrame(
        [(f"j{i}", "20261001_000000", t, "p", "u@x", t, t, t, "QUERY", "INSERT", "BATCH", "DONE", None, text,
          1, 1, 1, None, None, None, [ref], ref | {"table_id": f"dst{i}"}, None) for i, (text, _) in enumerate(cases)],
        schemas.QUERY_JOBS)
    cols = spark.createDataFrame(
        [("p", "d", "src", "x", 1), ("p", "d", "src", "Y", 2)]
        + [("p", "d", f"dst{i}", name, at) for i in range(len(cases)) for at, name in ((1, "a"), (2, "total"))],
        "project_id string, dataset_id string, table_name string, column_name string, ordinal_position int")
    got = defaultdict(set)
    for r in columns.column_lineage(patterned_jobs(jobs), cols).collect():
        assert (r.source_table, r.n_jobs, r.last_job) == ("p.d.src", 1, t)
        got[r.target_table].add((r.target_column, r.source_column))
    for i, (text, expected) in enumerate(cases):
        assert got[f"p.d.dst{i}"] == expected, text


def test_column_lineage_of_tables_that_read_themselves(spark):
    # Job rows and catalog columns made up for the test.
    from slotscope.operators.patterns import patterned_jobs
    cases = [
        ("INSERT INTO `p.d.t0` (a, total) SELECT a, total + 1 FROM `p.d.t0`", False,
         {("a", "t0", "a"), ("total", "t0", "total")}),
        ("UPDATE p.d.t1 SET total = total + s.x FROM p.d.src s WHERE a = s.x", True,
         {("total", "t1", "total"), ("total", "src", "x")}),
        ("MERGE p.d.t2 T USING p.d.src S ON T.a = S.x WHEN MATCHED THEN UPDATE SET total = T.total + S.x, a = S.a "
         "WHEN NOT MATCHED THEN INSERT ROW", True,
         {("total", "t2", "total"), ("total", "src", "x"), ("a", "src", "a"), ("x", "src", "x")}),
        ("MERGE `p.d.t3` T USING (SELECT * FROM `p.d.t3` WHERE a > 3) S ON T.a = S.a "
         "WHEN MATCHED THEN UPDATE SET total = S.a", False, {("total", "t3", "a")}),
    ]
    t = dt.datetime(2026, 10, 1)
    src = {"project_id": "p", "dataset_id": "d", "table_id": "src"}
    jobs = spark.createDataFrame(
        [(f"j{i}", "20261001_000000", t, "p", "u@x", t, t, t, "QUERY", "INSERT", "BATCH", "DONE", None, text, 1, 1, 1,
          None, None, None, [src | {"table_id": f"t{i}"}] + [src] * other, src | {"table_id": f"t{i}"}, None)
         for i, (text, other, _) in enumerate(cases)], schemas.QUERY_JOBS)
    cols = spark.createDataFrame(
        [("p", "d", "src", "x", 1), ("p", "d", "src", "a", 2)]
        + [("p", "d", f"t{i}", name, at) for i in range(len(cases)) for at, name in ((1, "a"), (2, "total"))],
        "project_id string, dataset_id string, table_name string, column_name string, ordinal_position int")
    got = defaultdict(set)
    for r in columns.column_lineage(patterned_jobs(jobs), cols).collect():
        got[r.target_table].add((r.target_column, r.source_table.removeprefix("p.d."), r.source_column))
    for i, (text, _, expected) in enumerate(cases):
        assert got[f"p.d.t{i}"] == expected, text


def brute_force_versions(rows, runs):
    """Versions of each table from its snapshots in run order."""
    by_table = defaultdict(dict)
    for r in rows:
        by_table[(r.project_id, r.dataset_id, r.table_name)][r.snapshot_run_id] = r
    order = sorted(runs, key=lambda x: (runs[x], x))
    out = set()
    for key, snaps in by_table.items():
        current = None
        for i, run in enumerate(order):
            s = snaps.get(run)
            defn = None if s is None else (s.table_type, s.partition_column,
                                           tuple(s.clustering_columns) if s.clustering_columns is not None else None,
                                           s.ddl)
            if current is not None and defn != current[1]:
                out.add((key, current[0], runs[run] if s is None else s.snapshot_time))
                current = None
            if s is not None and current is None:
                current = (s.snapshot_time, defn)
        if current is not None:
            out.add((key, current[0], None))
    return out


def test_scd_history_matches_brute_force(spark, sf001, odd):
    for folder in (sf001, odd):
        snaps = Inputs(spark, folder).table_snapshots.dropDuplicates(
            ["snapshot_run_id", "project_id", "dataset_id", "table_name"]).collect()
        runs = {}
        for r in Inputs(spark, folder).table_snapshots.select("snapshot_run_id", "snapshot_time").collect():
            runs[r.snapshot_run_id] = min(runs.get(r.snapshot_run_id, r.snapshot_time), r.snapshot_time)
        got = {((r.project_id, r.dataset_id, r.table_name), r.valid_from, r.valid_to)
               for r in catalog.catalog_scd_history(spark, folder).collect()}
        assert got == brute_force_versions(snaps, runs)


def test_recommendation_diff_is_consistent(spark, sf001):
    from slotscope.plans import workload
    diff = workload.recommendation_diff(spark, sf001).collect()
    current = {(r.rule, r.subject): r for r in workload.build_recommendations(spark, sf001).collect()}
    previous = {(r.rule, r.subject): r for r in workload.recommendations_of(
        workload.inputs_before(spark, sf001, "2026-10-15T00:00:00Z")).collect()}
    assert len(diff) == len(set(current) | set(previous))
    for r in diff:
        key = (r.rule, r.subject)
        expect = "kept" if key in current and key in previous else ("new" if key in current else "resolved")
        assert r.change == expect
        assert r.new_rank == (current[key].rule_rank if key in current else None)
        assert r.old_impact == (previous[key].impact if key in previous else None)
