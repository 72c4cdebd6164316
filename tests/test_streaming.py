"""Streaming and incremental merges give the same tables as the batch jobs,
across restarts and replays."""

from __future__ import annotations

import datetime as dt
import tempfile
from pathlib import Path

import pyarrow.parquet as pq
from slotscope import schemas
from slotscope.operators import unify
from slotscope.streaming import silence

T0 = dt.datetime(2026, 10, 1, 9, 0, 0)


def job(job_id, run, state, minute, error=None, slot=1000, project="p1"):
    """A job row; values are made up for the test."""
    created = T0 + dt.timedelta(minutes=minute)
    end = created + dt.timedelta(minutes=2) if state == "DONE" else None
    return (job_id, run, created + dt.timedelta(hours=6), project, "User@Example.com ", created,
            created + dt.timedelta(seconds=5), end, "QUERY", "SELECT", "INTERACTIVE", state,
            ({"reason": error, "location": None, "message": f"failed {minute}"} if error else None),
            f"select {minute} from t", 10, 10, slot, None, None, None, None, None, None)


def sample_jobs(spark):
    rows = [
        job("a", "20261001_060000", "PENDING", 0),
        job("a", "20261001_120000", "DONE", 0),
        job("b", "20261001_060000", "DONE", 3, error="quota"),
        job("b", "20261001_060000", "DONE", 3, error="quota"),  # a re-landed copy
        job("c", "20261001_180000", "DONE", 70),
        job("d", "20261001_060000", "RUNNING", 5),
        job("d", "20261001_180000", "DONE", 5, error="quota"),
    ] + [job(f"f{i}", "20261001_120000", "DONE", 16 + i, error="timeout") for i in range(6)]
    return spark.createDataFrame(rows, schemas.QUERY_JOBS)


def expected_unified(jobs):
    return unify.unify_jobs(jobs)


def test_silent_runs_alert_once_over_restarts(spark):
    # Made-up log lines: a stops for good, b ends well, c stops and later goes on.
    def line(run, no, time, message):
        return f"gs://b/logs/pipeline_execution_20261001_00000{run}.log", no, f"[2026-10-01 {time}] [INFO] {message}"

    batches = [[line(1, 1, "00:00:00", "STEP 1 of 7: Install"), line(2, 1, "00:10:00", "STEP 1 of 7: Install")],
               [line(3, 1, "00:30:00", "begin"), line(2, 2, "00:40:00", "Status: SUCCESS - done")],
               [line(3, 2, "01:00:00", "STEP 2 of 7: Load")],
               [line(1, 1, "00:00:00", "STEP 1 of 7: Install"), line(3, 3, "02:00:01", "more"), line(3, 4, "05:00:00", "more")]]
    work, counts = tempfile.mkdtemp(prefix="slotscope-silent-"), []
    for batch in batches:
        spark.createDataFrame(batch, schemas.RUN_LOG_LINES).coalesce(1).write.mode("append").parquet(f"{work}/source")
        silence.silent_run_alerts(spark, f"{work}/source", f"{work}/alerts", f"{work}/ck").awaitTermination()
        counts.append(silence.read_alerts(spark, f"{work}/alerts").count())
    found = {r["run_id"][-1]: (r["silent_since"], r["last_step"]) for r in silence.read_alerts(spark, f"{work}/alerts").collect()}
    day = dt.datetime(2026, 10, 1)
    assert found == {"1": (day, 1), "3": (day + dt.timedelta(hours=1), 2)} and counts == [0, 0, 0, 2]
