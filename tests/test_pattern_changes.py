"""The changes that each extraction run makes to the query patterns, against patterns worked out afresh after every run."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from slotscope import schemas
from slotscope.operators.patterns import patterned_jobs, query_patterns
from slotscope.streaming.pattern_changes import FIGURES, PatternHistory, in_succession

EMPTY = (0, 0, 0, 0, 0, None, None)


def made_up_log(spark, runs: int = 7, seed: int = 3):
    """Jobs that come back with other texts, users, times, types and costs, some rows twice."""
    rng, rows = random.Random(seed), []
    texts = ["select 1", "SELECT  2 -- x", "select a from t", "select b from t", "  ", None]
    for run in range(runs):
        for job in rng.sample(range(14), 6):
            row = dict.fromkeys(schemas.QUERY_JOBS.names) | {
                "job_id": f"j{job}", "extract_run_id": f"r{run}", "job_type": rng.choice(["QUERY"] * 5 + ["LOAD"]),
                "query": rng.choice(texts), "user_email": rng.choice(["a@x", " A@X", "b@x"]),
                "creation_time": dt.datetime(2026, 1, 1 + job + rng.choice([0, 0, 3])),
                "total_bytes_processed": rng.choice([None, 5, 7]), "total_slot_ms": rng.choice([None, 1, 2]),
                "error_result": rng.choice([None, {"reason": "x"}])}
            rows += [row] * rng.choice([1, 1, 2])
    return spark.createDataFrame(rows, schemas.QUERY_JOBS)


def figures(df) -> dict:
    return {r["pattern_id"]: tuple(r[c] for c in FIGURES) for r in df.collect()}


def test_every_run_has_its_changes(spark, tmp_path):
    log, expected, before = made_up_log(spark), {}, {}
    for run in (f"r{i}" for i in range(7)):
        now = figures(query_patterns(patterned_jobs(log.where(log["extract_run_id"] <= run))))
        for pattern in before.keys() | now.keys():
            if now.get(pattern, EMPTY) != before.get(pattern, EMPTY):
                expected[run, pattern] = now.get(pattern, EMPTY)
        before = now
    assert EMPTY in expected.values()
    for size in (1, 3, 50):
        history = PatternHistory(spark, f"{tmp_path}/{size}")
        batches = history.take_up(log, size)
        found = [((r["extract_run_id"], r["pattern_id"]), tuple(r[c] for c in FIGURES)) for r in history.changes(batches).collect()]
        assert len(found) == len(expected) and dict(found) == expected
        assert figures(history.patterns(batches)) == before


def test_versions_of_a_job_are_brought_together_once(spark):
    day = dt.datetime(2026, 1, 1)
    rows = [("j", "r1", b"a", day), ("j", "r2", b"a", day), ("j", "r3", b"b", day), ("j", "r4", None, day), ("k", "r2", b"a", day)]
    found = in_succession(spark.createDataFrame(rows, "job_id string, extract_run_id string, pattern_id binary, creation_time timestamp"))
    assert found._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
    assert sorted((r["extract_run_id"], r["next_run"] or "", r["same"], r["until"] or "") for r in found.collect()) == [
        ("r1", "r2", False, "r3"), ("r2", "", False, ""), ("r2", "r3", True, "r3"), ("r3", "r4", False, "r4"), ("r4", "", False, "")]


def test_goes_on_after_a_stop_without_the_older_rows(spark, tmp_path):
    log = made_up_log(spark, seed=8)
    whole, stopped = (PatternHistory(spark, f"{tmp_path}/{name}") for name in ("whole", "stopped"))
    assert stopped.take_up(log, 3, stop_after=1) == ["r2"]
    # What a batch wrote before it was stopped is written anew.
    spark.range(3).write.parquet(f"{tmp_path}/stopped/versions/r5")
    later = log.where("extract_run_id > 'r2'")
    batches = stopped.take_up(later, 3)
    assert batches == stopped.take_up(log, 3) == ["r2", "r5", "r6"]
    expected = whole.changes(whole.take_up(log)).collect()
    assert sorted(map(repr, stopped.changes(batches).collect())) == sorted(map(repr, expected))


def test_empty_log(spark, tmp_path):
    history = PatternHistory(spark, str(tmp_path))
    batches = history.take_up(spark.createDataFrame([], schemas.QUERY_JOBS))
    assert batches == [] and history.changes(batches).count() == history.patterns(batches).count() == 0
