"""How many slots each reservation needs."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from slotscope.operators.refreshes import without_parts
from slotscope.session import saved

MINUTE_US = 60_000_000


def load_steps(jobs: DataFrame) -> DataFrame:
    """(reservation_id, load, minutes) over the minutes from each reservation's first to its last change.

    A job adds its share to the minutes in which it starts and ends, and a constant
    load to those between. Only where that constant begins and ends is written, so
    a job that runs for days gives a few rows. The constants are decimals, so that
    they cancel out exactly.
    """
    start, end = F.unix_micros("start_time"), F.unix_micros("end_time")
    first, last = (F.floor(t / F.lit(MINUTE_US)) for t in (start, end))
    slots = F.col("total_slot_ms") * F.lit(1000.0) / F.greatest(end - start, F.lit(1))
    steady = F.when(last > first, slots).otherwise(0).cast("decimal(38,12)")

    def change(minute, share, steady):
        return F.struct(minute.cast("long").alias("minute"), share.cast("double").alias("share"),
                        steady.cast("decimal(38,12)").alias("steady"))

    inside = change(first, F.col("total_slot_ms") / F.lit(60_000.0), F.lit(0))
    over = [change(first, slots * ((first + 1) * MINUTE_US - start) / MINUTE_US, F.lit(0)),
            change(first + 1, F.lit(0), steady), change(last, slots * (end - last * MINUTE_US) / MINUTE_US, -steady)]
    changes = jobs.select("reservation_id", F.inline(F.when(first == last, F.array(inside)).otherwise(F.array(*over))))
    minutes = changes.groupBy("reservation_id", "minute").agg(F.sum("share").alias("share"), F.sum("steady").alias("steady"))
    order = Window.partitionBy("reservation_id").orderBy("minute")
    running = F.sum("steady").over(order.rowsBetween(Window.unboundedPreceding, 0)).cast("double")
    gap = F.coalesce(F.lead("minute").over(order) - F.col("minute") - 1, F.lit(0))
    levels = minutes.select("reservation_id", "share", running.alias("running"), gap.alias("gap"))
    return levels.select("reservation_id", F.inline(F.array(
        F.struct((F.col("running") + F.col("share")).alias("load"), F.lit(1).cast("long").alias("minutes")),
        F.struct(F.col("running").alias("load"), F.col("gap").alias("minutes"))))).where("minutes > 0")


def reservation_sizing(unified: DataFrame) -> DataFrame:
    """Mean, greatest and usual load of each reservation over all minutes of the log, idle ones included."""
    jobs = saved(without_parts(unified.where((F.col("end_time") >= F.col("start_time")) & F.col("total_slot_ms").isNotNull())
                               .select("job_id", "parent_job_id", "reservation_id", "start_time", "end_time", "total_slot_ms")))
    span = jobs.agg((F.floor(F.unix_micros(F.max("end_time")) / F.lit(MINUTE_US))
                     - F.floor(F.unix_micros(F.min("start_time")) / F.lit(MINUTE_US)) + 1)).scalar()
    loads = load_steps(jobs).groupBy("reservation_id", "load").agg(F.sum("minutes").alias("minutes"))
    idle = loads.groupBy("reservation_id").agg((span - F.sum("minutes")).alias("minutes")).select(
        "reservation_id", F.lit(0.0).alias("load"), "minutes")
    upto = Window.partitionBy("reservation_id").orderBy("load").rangeBetween(Window.unboundedPreceding, 0)
    ranked = loads.unionByName(idle).where("minutes > 0").withColumns({
        "upto": F.sum("minutes").over(upto), "n_minutes": F.sum("minutes").over(Window.partitionBy("reservation_id"))})

    def covering(percent: int):
        return F.min(F.when(100 * F.col("upto") >= percent * F.col("n_minutes"), F.col("load"))).alias(f"p{percent}_slots")

    return ranked.groupBy("reservation_id").agg(
        F.max("n_minutes").alias("n_minutes"), (F.sum(F.col("load") * F.col("minutes")) / F.max("n_minutes")).alias("mean_slots"),
        covering(50), covering(90), covering(99), F.max("load").alias("max_slots"))
