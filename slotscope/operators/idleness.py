"""How long tables lie unread, and how often they are read again after that."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DAY_US = 86_400_000_000


def idle_spells(unified: DataFrame) -> DataFrame:
    """(idle_days, returned, n): how many spells of each length there were, and whether a read ended them.

    Every read of a table begins a spell, which its next read ends; the last one is
    still open at the end of the log. Spells between the reads of one calendar day are
    shorter than a day, so only each day's first and last read have to be put in order.
    """
    at = F.unix_micros("creation_time")
    reads = unified.where("job_type = 'QUERY'").select(
        F.explode(F.array_distinct("referenced_tables")).alias("table"), at.alias("at")).where("table is not null")
    days = reads.groupBy("table", F.floor(F.col("at") / DAY_US).alias("day")).agg(
        F.min("at").alias("first"), F.max("at").alias("last"), F.count(F.lit(1)).alias("n"))
    following = F.lead("first").over(Window.partitionBy("table").orderBy("day"))
    spells = days.withColumns({"next": following, "end": unified.agg(F.max(at)).scalar()})
    length = F.floor((F.coalesce("next", "end") - F.col("last")) / DAY_US).cast("int")
    both = F.array(F.struct(length.alias("idle_days"), F.col("next").isNotNull().alias("returned"), F.lit(1).cast("bigint").alias("n")),
                   F.struct(F.lit(0).alias("idle_days"), F.lit(True).alias("returned"), (F.col("n") - 1).alias("n")))
    return spells.select(F.inline(both)).groupBy("idle_days", "returned").agg(F.sum("n").alias("n"))


def idle_table_return_rate(unified: DataFrame) -> DataFrame:
    """For each number of idle days, the share of tables that are read again after it.

    Spells that are still open count as idle for as long as they were seen, so that
    recent ones don't pass for tables that nobody comes back to. The windows below
    see one row per day of the log.
    """
    counts = idle_spells(unified).groupBy("idle_days").agg(
        F.sum("n").alias("n"), F.coalesce(F.sum(F.when(F.col("returned"), F.col("n"))), F.lit(0)).alias("n_returned"))
    longest = counts.agg(F.max("idle_days").alias("longest")).where("longest is not null")
    days = longest.select(F.explode(F.sequence(F.lit(0), "longest")).alias("idle_days"))
    longer = Window.orderBy(F.col("idle_days").desc())
    idle = days.join(counts, "idle_days", "left").select(
        "idle_days", F.sum(F.coalesce("n", F.lit(0))).over(longer).alias("n_idle"), F.coalesce("n_returned", F.lit(0)).alias("n_returned"))
    stay = 1 - F.col("n_returned") / F.col("n_idle")
    # A product as a sum of logarithms; from a length that all return from, the rate is 1.
    never = F.max((stay <= 0).cast("int")).over(longer)
    kept = F.exp(F.sum(F.when(stay > 0, F.ln(stay)).otherwise(0.0)).over(longer))
    return idle.select("idle_days", "n_idle", "n_returned", F.when(never == 1, 1.0).otherwise(1 - kept).alias("return_rate"))
