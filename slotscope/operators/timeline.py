"""Time-ordered analyses: runtimes, queue waits, sessions, concurrency,
retries and cost anomalies.

Sequential questions ("the previous job", "the running count") are answered
inside bounded time buckets instead of windows over a whole user or project,
so one very busy key never lands in a single task: a session can only break
between gap-sized buckets, a retry lies in its failure's bucket or the next,
and concurrency is swept per project-hour with the count carried in from
the jobs already running at the hour's start.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from slotscope.functions.common import count_where, failed, millis_between, norm_user, utc_day
from slotscope.operators.quantiles import exact_percentiles


def runtimes(patterned: DataFrame) -> DataFrame:
    """DONE patterned jobs without error and with both times, and runtime_ms."""
    ok = patterned.where((F.col("state") == "DONE") & F.col("error_result").isNull()
                         & F.col("start_time").isNotNull() & F.col("end_time").isNotNull())
    return ok.withColumn("runtime_ms", millis_between("end_time", "start_time"))


def pattern_runtime_percentiles(patterned: DataFrame) -> DataFrame:
    stats = exact_percentiles(runtimes(patterned), ["pattern_id"], "runtime_ms",
                              {"p50_ms": 0.5, "p90_ms": 0.9, "p99_ms": 0.99})
    return stats.select("pattern_id", "n", "p50_ms", "p90_ms", "p99_ms",
                        F.col("max").alias("max_ms"))


def slow_query_outliers(patterned: DataFrame, min_n: int = 10, factor: float = 3) -> DataFrame:
    rt = runtimes(patterned)
    med = exact_percentiles(rt, ["pattern_id"], "runtime_ms", {"p50_ms": 0.5}).where(
        F.col("n") >= min_n).select("pattern_id", "p50_ms")
    return (rt.join(med, "pattern_id")
            .where(F.col("runtime_ms") > F.lit(factor) * F.col("p50_ms"))
            .select("job_id", "pattern_id", "runtime_ms", "p50_ms",
                    F.when(F.col("p50_ms") == 0, F.lit(None).cast("double"))
                    .otherwise(F.col("runtime_ms") / F.col("p50_ms")).alias("ratio"),
                    norm_user().alias("user"), "creation_time"))


def queue_wait_stats(unified: DataFrame) -> DataFrame:
    waits = unified.where(F.col("start_time").isNotNull()).withColumn(
        "wait_ms", millis_between("start_time", "creation_time"))
    means = waits.groupBy("project_id", "priority").agg(
        F.avg("wait_ms").alias("mean_wait_ms"),
        count_where(F.col("wait_ms") > 60000).alias("n_over_60s"))
    p95 = exact_percentiles(waits, ["project_id", "priority"], "wait_ms", {"p95_wait_ms": 0.95})
    return p95.join(means, ["project_id", "priority"]).select(
        "project_id", "priority", "n", "mean_wait_ms", "p95_wait_ms",
        F.col("max").alias("max_wait_ms"), "n_over_60s")


def user_sessions(unified: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Sessions of each user's jobs split by idle gaps longer than ``gap``.

    Two jobs in the same gap-wide bucket are less than ``gap`` apart, so a
    session only breaks between consecutive non-empty buckets. Jobs are
    reduced to one row per (user, bucket) before the per-user window, which
    therefore sees at most one row per bucket of time, not one per job.
    """
    gap_us = gap_minutes * 60 * 1000000
    t = F.unix_micros("creation_time")
    buckets = (unified.select(norm_user().alias("user"), "creation_time", "error_result",
                              "total_bytes_processed", F.floor(t / F.lit(gap_us)).alias("b"))
               .groupBy("user", "b")
               .agg(F.min("creation_time").alias("first_t"), F.max("creation_time").alias("last_t"),
                    F.count(F.lit(1)).alias("n_jobs"), count_where(failed()).alias("n_failed"),
                    F.sum("total_bytes_processed").alias("bytes")))
    w = Window.partitionBy("user").orderBy("b")
    prev_last = F.lag("last_t").over(w)
    starts = buckets.withColumn(
        "_new", F.when(prev_last.isNull() | (F.unix_micros("first_t") - F.unix_micros(prev_last)
                                             > F.lit(gap_us)), 1).otherwise(0))
    sessions = starts.withColumn(
        "_sid", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    return (sessions.groupBy("user", "_sid")
            .agg(F.min("first_t").alias("session_start"), F.max("last_t").alias("session_end"),
                 F.sum("n_jobs").cast("bigint").alias("n_jobs"),
                 F.sum("n_failed").cast("bigint").alias("n_failed"),
                 F.coalesce(F.sum("bytes"), F.lit(0)).cast("bigint").alias("total_bytes"))
            .drop("_sid"))


def peak_concurrency(unified: DataFrame) -> DataFrame:
    """Daily peak of simultaneously running jobs per project.

    Each running interval [start, end) is cut into the UTC hours it touches.
    Per project-hour, the jobs already running at the hour's start form the
    carried-in count; starts add one and ends remove one, and a running sum
    over the hour's distinct instants gives concurrency. A job ending when
    another starts does not overlap it, since both changes apply at once.
    """
    hour_us = 3600 * 1000000
    jobs = unified.where(F.col("start_time").isNotNull() & F.col("end_time").isNotNull()
                         & (F.col("end_time") > F.col("start_time"))).select(
        "project_id", F.unix_micros("start_time").alias("s"), F.unix_micros("end_time").alias("e"))
    hours = jobs.select("*", F.explode(F.sequence(
        F.floor(F.col("s") / hour_us), F.floor((F.col("e") - 1) / hour_us))).alias("h"))
    h0 = F.col("h") * F.lit(hour_us)
    events = hours.select(
        "project_id", "h",
        F.explode(F.array(
            F.struct(F.when(F.col("s") < h0, h0).otherwise(F.col("s")).alias("t"),
                     F.lit(1).alias("d")),
            F.struct(F.when(F.col("e") < h0 + F.lit(hour_us), F.col("e")).alias("t"),
                     F.lit(-1).alias("d")))).alias("ev"))
    deltas = (events.where(F.col("ev.t").isNotNull())
              .groupBy("project_id", "h", F.col("ev.t").alias("t"))
              .agg(F.sum("ev.d").alias("d")))
    w = Window.partitionBy("project_id", "h").orderBy("t")
    conc = deltas.withColumn("c", F.sum("d").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    # Greatest count first, then the earliest instant reaching it.
    per_hour = conc.groupBy("project_id", "h").agg(
        F.max(F.struct("c", (-F.col("t")).alias("neg_t"))).alias("best"))
    per_day = (per_hour.select("project_id",
                               utc_day(F.timestamp_micros(F.col("h") * F.lit(hour_us))).alias("day"),
                               F.col("best.c").alias("c"), (-F.col("best.neg_t")).alias("t"))
               .groupBy("project_id", "day")
               .agg(F.max(F.struct("c", (-F.col("t")).alias("neg_t"))).alias("best")))
    started = (unified.where(F.col("start_time").isNotNull())
               .groupBy("project_id", utc_day("start_time").alias("day"))
               .agg(F.count(F.lit(1)).alias("n_started")))
    return (per_day.join(started, ["project_id", "day"], "left")
            .select("project_id", "day", F.col("best.c").cast("bigint").alias("peak"),
                    F.timestamp_micros(-F.col("best.neg_t")).alias("peak_at"),
                    F.coalesce("n_started", F.lit(0)).cast("bigint").alias("n_started")))


def retry_after_failure(patterned: DataFrame, within_minutes: int = 15) -> DataFrame:
    """For each failed job: the earliest later job of the same user and
    pattern within ``within`` minutes, and whether it succeeded.

    Jobs are bucketed by ``within``-wide windows: the retry lies either later
    in the failure's own bucket or in the next bucket. Within a bucket the
    next instant comes from a window over the bucket's distinct instants.
    """
    w_us = within_minutes * 60 * 1000000
    jobs = patterned.select(
        "job_id", norm_user().alias("user"), "pattern_id", "creation_time",
        F.unix_micros("creation_time").alias("t"),
        ((F.col("state") == "DONE") & F.col("error_result").isNull()).alias("ok"),
        failed().alias("is_failed"))
    jobs = jobs.withColumn("b", F.floor(F.col("t") / F.lit(w_us)))
    key = ["user", "pattern_id", "b"]
    instants = jobs.groupBy(*key, "t").agg(
        F.min(F.struct("job_id", "ok")).alias("first"))
    w = Window.partitionBy(*key).orderBy("t")
    nxt = instants.select(*key, "t", F.lead("t").over(w).alias("nt"),
                          F.lead("first").over(w).alias("nfirst"))
    bucket_first = instants.groupBy("user", "pattern_id", "b").agg(
        F.min(F.struct("t", F.col("first.job_id").alias("job_id"),
                       F.col("first.ok").alias("ok"))).alias("bf")
    ).select("user", "pattern_id", (F.col("b") - 1).alias("b"), "bf")
    failed_jobs = jobs.where("is_failed").select("job_id", *key, "t")
    cand = (failed_jobs.join(nxt, key + ["t"], "left").join(bucket_first, key, "left"))
    r_t = F.coalesce(F.col("nt"), F.col("bf.t"))
    r_id = F.when(F.col("nt").isNotNull(), F.col("nfirst.job_id")).otherwise(F.col("bf.job_id"))
    r_ok = F.when(F.col("nt").isNotNull(), F.col("nfirst.ok")).otherwise(F.col("bf.ok"))
    hit = r_t.isNotNull() & (r_t - F.col("t") <= F.lit(w_us))
    return cand.select(
        "job_id", hit.alias("retried"),
        F.when(hit, r_id).alias("retry_job_id"),
        F.when(hit, r_ok).alias("retry_succeeded"),
        F.when(hit, (r_t - F.col("t")) / F.lit(1e6)).alias("delay_s"))


def cost_anomalies(daily: DataFrame, window_days: int = 14, z_min: float = 3) -> DataFrame:
    """Project-days whose billed bytes exceed the previous ``window_days``
    days' mean by ``z_min`` population standard deviations. Days without
    jobs inside a project's range count as zero. The window runs over one
    row per project-day, so its size is bounded by the calendar span."""
    span = daily.groupBy("project_id").agg(F.min("day").alias("d0"), F.max("day").alias("d1"))
    days = span.select("project_id", F.explode(F.sequence("d0", "d1")).alias("day"))
    filled = (days.join(daily.select("project_id", "day", "bytes_billed"), ["project_id", "day"],
                        "left")
              .withColumn("bytes_billed", F.coalesce("bytes_billed", F.lit(0)).cast("bigint")))
    w = Window.partitionBy("project_id").orderBy("day").rowsBetween(-window_days, -1)
    base = filled.select(
        "project_id", "day", "bytes_billed",
        F.count(F.lit(1)).over(w).alias("_k"),
        F.avg("bytes_billed").over(w).alias("baseline_mean"),
        F.stddev_pop("bytes_billed").over(w).alias("baseline_std"))
    return (base.where((F.col("_k") == window_days) & (F.col("baseline_std") > 0)
                       & (F.col("bytes_billed")
                          > F.col("baseline_mean") + F.lit(z_min) * F.col("baseline_std")))
            .select("project_id", "day", "bytes_billed", "baseline_mean", "baseline_std",
                    ((F.col("bytes_billed") - F.col("baseline_mean")) / F.col("baseline_std"))
                    .alias("z")))
