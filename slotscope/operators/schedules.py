"""How well refresh schedules fit the use of the tables they refresh."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from slotscope.functions.common import count_where, sum0
from slotscope.operators.quantiles import exact_percentiles
from slotscope.operators.refreshes import succeeded, without_parts, writes_named_table
from slotscope.session import saved

NAMES = ["project_id", "dataset_id", "table_id"]


def refreshes_read(refreshes: DataFrame, reads: DataFrame) -> DataFrame:
    """(table, job_id, age_us) of each read's last refresh that ended by its start.

    Each hour of a table is searched on its own, with the last refresh of the
    hours before carried over, so a busy table's reads spread over tasks.
    """
    hour = F.date_trunc("hour", "at").alias("hour")
    refresh = F.struct("at", "job_id")
    events = refreshes.select("table", hour, "at", F.lit(0).alias("kind"), refresh.alias("refresh")).unionByName(
        reads.select("table", hour, "at", F.lit(1).alias("kind"), F.lit(None).cast("struct<at:timestamp,job_id:string>").alias("refresh")))
    earlier = Window.partitionBy("table").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    carried = events.groupBy("table", "hour").agg(F.max("refresh").alias("last")).select(
        "table", "hour", F.max("last").over(earlier).alias("carried"))
    inside = Window.partitionBy("table", "hour").orderBy("at", "kind").rowsBetween(Window.unboundedPreceding, 0)
    found = events.withColumn("inside", F.max("refresh").over(inside)).where("kind = 1").join(carried, ["table", "hour"])
    used = found.withColumn("used", F.coalesce("inside", "carried")).where("used is not null")
    return used.select("table", "used.job_id", (F.unix_micros("at") - F.unix_micros("used.at")).alias("age_us"))


def refresh_schedule_fit(unified: DataFrame) -> DataFrame:
    """Per refreshed table: refreshes that nobody read before the next one, their cost, and the data's age when read."""
    done = saved(unified.where(succeeded() & F.col("start_time").isNotNull() & F.col("end_time").isNotNull()).select(
        "job_id", "parent_job_id", "start_time", "end_time", "total_bytes_processed", "total_slot_ms", "referenced_tables",
        "destination_table", writes_named_table().alias("named")))
    whole = F.lit(True)
    for name in NAMES:
        whole &= F.col(f"destination_table.{name}").isNotNull()
    refreshes = saved(without_parts(done.where(F.col("named") & whole).select(
        "job_id", "parent_job_id", F.col("end_time").alias("at"), F.col("destination_table").alias("table"),
        "total_bytes_processed", "total_slot_ms"), ["table"]))
    reads = done.select("job_id", "parent_job_id", F.col("start_time").alias("at"), "destination_table",
                        F.explode(F.array_distinct("referenced_tables")).alias("table")).where(
        F.col("table").isNotNull() & ~F.col("table").eqNullSafe(F.col("destination_table")))
    used = saved(refreshes_read(refreshes, without_parts(reads, ["table"])))
    newest = refreshes.groupBy("table").agg(F.max(F.struct("at", "job_id"))["job_id"].alias("newest"))
    marked = refreshes.join(used.select("table", "job_id", F.lit(True).alias("read")).distinct(), ["table", "job_id"], "left") \
        .join(newest, "table")
    unread = F.col("read").isNull() & (F.col("job_id") != F.col("newest"))
    counts = marked.groupBy("table").agg(
        F.count(F.lit(1)).alias("n_refreshes"), count_where(unread).alias("n_unread"),
        sum0(F.when(unread, F.col("total_bytes_processed"))).alias("unread_bytes"),
        sum0(F.when(unread, F.col("total_slot_ms"))).alias("unread_slot_ms"))
    # The middle counted from below and from above: the same value, or the two around the middle.
    ages = exact_percentiles(used.select("table", F.explode(F.array(F.lit(1), F.lit(-1))).alias("sign"), "age_us")
                             .withColumn("age_us", F.col("age_us") * F.col("sign")), ["table", "sign"], "age_us", {"middle": 0.5})
    median = ages.groupBy("table").agg(F.max("n").alias("n_reads"), (F.sum(F.col("middle") * F.col("sign")) / 2e6).alias("median_age_s"))
    return counts.join(median, "table", "left").select(
        "table.project_id", "table.dataset_id", F.col("table.table_id").alias("table_name"), "n_refreshes", "n_unread",
        "unread_bytes", "unread_slot_ms", F.coalesce("n_reads", F.lit(0)).alias("n_reads"), "median_age_s")
