"""Table refreshes: what they waited for, and whether anybody reads their results.

A refresh is a successful job that writes a named table. Refreshes that feed one
another form chains; their questions are answered with one row per refresh or
table, never with all pairs that a chain joins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from slotscope.functions.common import sum0, table_fqn, utc_day
from slotscope.session import saved

#: Length of the stretches of a day in which reads look for the last write before them.
STRETCH_MINUTES = 10


def succeeded() -> Column:
    return (F.col("state") == "DONE") & F.col("error_result").isNull()


def writes_named_table() -> Column:
    """Anonymous result datasets begin with an underscore."""
    dataset = F.col("destination_table.dataset_id")
    return F.coalesce(~dataset.startswith("_"), F.lit(False))


def without_parts(jobs: DataFrame, same: list[str] | None = None) -> DataFrame:
    """``jobs`` without those whose parent is another one of them, with equal ``same`` columns if given.

    A parent's times and costs already include those of its parts. Most jobs have no parent;
    they are looked up by their own id, which is no match either, so that they spread over tasks.
    """
    parents = jobs.select(F.col("job_id").alias("_parent"), *[F.col(c).alias(f"_{c}") for c in same or []])
    match = (F.coalesce("parent_job_id", "job_id") == F.col("_parent")) & (F.col("job_id") != F.col("_parent"))
    for c in same or []:
        match &= F.col(c).eqNullSafe(F.col(f"_{c}"))
    return jobs.join(parents, match, "left_anti")


def last_writes(reads: DataFrame, writes: DataFrame) -> DataFrame:
    """(job_id, before) of each read, ``before`` being the last write of the table that ended earlier that day.

    ``reads`` are (job_id, table, day, at) and ``writes`` (job_id, table, day, at), where a
    write's day is that of its start. Each stretch of a day is searched on its own, with
    the last write of the earlier stretches carried over, so a busy table's reads
    spread over tasks.
    """
    stretch = F.floor(F.unix_micros("at") / F.lit(STRETCH_MINUTES * 60_000_000)).alias("stretch")
    write = F.struct("at", "job_id")
    # At one instant reads come first: a write counts only if it ended before.
    events = reads.select("table", "day", stretch, "at", F.lit(0).alias("kind"), "job_id", F.lit(None).cast(
        "struct<at:timestamp,job_id:string>").alias("write")).unionByName(
        writes.select("table", "day", stretch, "at", F.lit(1).alias("kind"), "job_id", write.alias("write")))
    so_far = Window.partitionBy("table", "day").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    carried = events.groupBy("table", "day", "stretch").agg(F.max("write").alias("last")).select(
        "table", "day", "stretch", F.max("last").over(so_far).alias("carried")).where("carried is not null")
    inside = Window.partitionBy("table", "day", "stretch").orderBy("at", "kind").rowsBetween(Window.unboundedPreceding, 0)
    found = events.withColumn("inside", F.max("write").over(inside)).where("kind = 0")
    return found.join(carried, ["table", "day", "stretch"], "left").select(
        "job_id", F.greatest("inside", "carried").alias("before")).where("before is not null")


def refresh_critical_path(unified: DataFrame) -> DataFrame:
    """Each refresh traced back through the refreshes of the same day that it waited for.

    Its predecessor is the last refresh to end before its start among those that wrote
    a table it reads. Paths are joined up by pointer doubling: every round doubles the
    steps that a row covers, so a path of n steps takes about log2(n) rounds.
    """
    done = unified.where(succeeded() & writes_named_table() & (F.col("end_time") >= F.col("start_time")))
    refreshes = saved(without_parts(done.select("job_id", "parent_job_id", "start_time", "end_time", "referenced_tables",
                                                table_fqn("destination_table").alias("target"))))
    reads = refreshes.select("job_id", "target", utc_day("start_time").alias("day"), F.col("start_time").alias("at"),
                             F.explode(F.array_distinct(F.transform("referenced_tables", table_fqn))).alias("table")) \
        .where(F.col("table").isNotNull() & (F.col("table") != F.col("target")))
    writes = refreshes.select("job_id", F.col("target").alias("table"), utc_day("start_time").alias("day"),
                              F.col("end_time").alias("at"))
    before = last_writes(reads, writes).groupBy("job_id").agg(F.max("before")["job_id"].alias("next"))
    run = F.unix_micros("end_time") - F.unix_micros("start_time")
    paths = saved(refreshes.join(before, "job_id", "left").select(
        "job_id", "target", "end_time", "next", F.lit(1).alias("n_steps"), F.col("job_id").alias("first_job_id"),
        F.col("start_time").alias("path_start"), run.alias("run_us")))
    while not paths.where("next is not null").isEmpty():
        rest = paths.select(F.col("job_id").alias("next"), F.col("next").alias("_next"), F.col("n_steps").alias("_steps"),
                            F.col("first_job_id").alias("_first"), F.col("path_start").alias("_start"),
                            F.col("run_us").alias("_run"))
        longer = paths.where("next is not null").join(rest, "next").select(
            "job_id", "target", "end_time", F.col("_next").alias("next"), (F.col("n_steps") + F.col("_steps")).alias("n_steps"),
            F.col("_first").alias("first_job_id"), F.col("_start").alias("path_start"),
            (F.col("run_us") + F.col("_run")).alias("run_us"))
        paths = saved(paths.where("next is null").unionByName(longer))
    whole = F.unix_micros("end_time") - F.unix_micros("path_start")
    return paths.select("job_id", "target", "n_steps", "first_job_id", "path_start", "run_us",
                        (whole - F.col("run_us")).alias("wait_us"))


def hops_to_readers(edges: DataFrame, read: DataFrame) -> DataFrame:
    """(table, hops_to_reader) of every table from which a read one can be reached over (source, target) edges.

    A breadth-first search backwards from all read tables at once, so each table
    is found once, at its shortest distance; cycles end it like dead ends.
    """
    known = saved(read.select("table", F.lit(0).alias("hops_to_reader")).distinct())
    newest, hops = known, 0
    while True:
        hops += 1
        step = edges.join(newest.withColumnRenamed("table", "target"), "target").select(F.col("source").alias("table"))
        newest = saved(step.distinct().join(known, "table", "left_anti").withColumn("hops_to_reader", F.lit(hops)))
        if newest.isEmpty():
            return known
        known = saved(known.unionByName(newest)) if hops % 8 == 0 else known.unionByName(newest)


def refreshes_without_readers(unified: DataFrame) -> DataFrame:
    """Each refreshed table's cost and its distance to a table that anybody reads, null if there is none."""
    jobs = saved(unified.where(succeeded()).select(
        "job_id", "parent_job_id", "creation_time", "total_bytes_processed", "total_slot_ms",
        F.array_distinct(F.filter("referenced_tables", lambda t: t.isNotNull())).alias("sources"),
        F.when(writes_named_table(), F.col("destination_table")).alias("table")))
    refreshes = jobs.where("table is not null")
    read = jobs.where("table is null").select(F.explode("sources").alias("table")).distinct()
    edges = saved(refreshes.select(F.explode("sources").alias("source"), F.col("table").alias("target")).distinct()
                  .where(~F.col("source").eqNullSafe(F.col("target"))))
    cost = without_parts(refreshes, ["table"]).groupBy("table").agg(
        F.count(F.lit(1)).alias("n_refreshes"), sum0("total_bytes_processed").alias("total_bytes"),
        sum0("total_slot_ms").alias("total_slot_ms"))
    last = refreshes.groupBy("table").agg(F.max("creation_time").alias("last_refresh"))
    return last.join(cost, "table", "left").join(hops_to_readers(edges, read), "table", "left").select(
        "table.project_id", "table.dataset_id", F.col("table.table_id").alias("table_name"), "hops_to_reader",
        F.coalesce("n_refreshes", F.lit(0)).alias("n_refreshes"), F.coalesce("total_bytes", F.lit(0)).alias("total_bytes"),
        F.coalesce("total_slot_ms", F.lit(0)).alias("total_slot_ms"), "last_refresh")
