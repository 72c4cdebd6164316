"""Alerts for advisor runs that stop writing to their log without a result.

Each run's state holds the time of its last line, and a timer on event time goes
off when the other logs have moved on too far. Spark keeps states, timers and
progress in the query's checkpoint, and each alert is written once.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from slotscope import schemas
from slotscope.operators.runlog import parse_lines

STEP_START = r"^STEP ([0-9]+) of 7: "
ALERT = "log_path string, run_id string, silent_since timestamp, last_step int"
#: Microseconds of the last line, greatest step so far (-1 for none), and whether the run has a result or an alert.
STATE = "last long, step int, closed boolean"


def follow(limit_us: int):
    """A state function that takes the new lines of one run and gives at most one alert."""

    def run(key: tuple, parts: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        last, step, closed = state.get if state.exists else (None, -1, False)
        silent = state.hasTimedOut
        if not silent:
            lines = pd.concat(parts).groupby("at")[["step", "result"]].max()
            for at, new_step, result in lines.itertuples():
                if last is not None and at > last + limit_us and not closed:
                    silent = True
                    break
                last, step, closed = max(at, last or at), max(step, int(new_step)), closed or bool(result)
        if silent:
            since = dt.datetime(1970, 1, 1) + dt.timedelta(microseconds=last)
            yield pd.DataFrame({"log_path": [key[0]], "run_id": [key[1]], "silent_since": [since],
                                "last_step": pd.array([step if step >= 0 else None], "Int32")})
            closed = True
        state.update((last, step, closed))
        if not closed:
            # Due once a line of any log is later than the limit; the watermark is one second behind.
            state.setTimeoutTimestamp((last + limit_us) // 1000 - 1)

    return run


def silent_run_alerts(spark: SparkSession, source_dir: str, alerts_dir: str, checkpoint: str, limit_minutes: int = 60,
                      max_files: int | None = None):
    """Start (or resume) the query that appends an alert for each run that falls silent.

    Lines with a time must arrive in its order over all logs; log times are whole seconds.
    Repeated lines change nothing.
    """
    reader = spark.readStream.schema(schemas.RUN_LOG_LINES)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    message = F.col("message")
    step = F.regexp_extract(message, STEP_START, 1)
    lines = parse_lines(reader.parquet(source_dir)).where("ts is not null").select(
        "log_path", "run_id", F.col("ts").cast("timestamp").alias("ts"),
        F.when(step != "", step.cast("int")).otherwise(-1).alias("step"),
        (message.startswith("Status: SUCCESS") | message.startswith("Status: FAILURE")).alias("result"))
    alerts = lines.withColumn("at", F.unix_micros("ts")).withWatermark("ts", "1 second").groupBy("log_path", "run_id") \
        .applyInPandasWithState(follow(limit_minutes * 60_000_000), ALERT, STATE, "append", GroupStateTimeout.EventTimeTimeout)
    return alerts.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint) \
        .trigger(availableNow=True).start(alerts_dir)


def read_alerts(spark: SparkSession, alerts_dir: str) -> DataFrame:
    found = spark.read.schema(ALERT).parquet(alerts_dir)
    return found.withColumn("silent_since", F.col("silent_since").cast("timestamp_ntz"))
