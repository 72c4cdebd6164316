"""Dense row numbers over a sort without moving a group into one task.

``row_number()`` over a window with few or no partition keys sends every row
of a key to a single task. ``number_sorted`` instead range-partitions and
sorts the data across the cluster, counts rows per sorted partition (one
small row per partition), turns the counts into offsets and adds each row's
position inside its partition. The offsets table is bounded by the number of
partitions, so it is broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_PART_BITS = 33  # monotonically_increasing_id keeps the row index in the low 33 bits


def number_sorted(df: DataFrame, group_col: str, order: Sequence[Column], name: str) -> DataFrame:
    """Number rows from 1 within ``group_col`` in the given total order.

    ``order`` must make the order total within each group, so that numbers
    do not depend on how ties fall.
    """
    # Ids are assigned once and written to the checkpoint folder, so the
    # counts and the numbering below read the same ids.
    sorted_df = df.orderBy(F.col(group_col).asc(), *order).withColumn(
        "_mid", F.monotonically_increasing_id()).checkpoint()
    with_part = sorted_df.withColumn("_part", F.shiftright("_mid", _PART_BITS)).withColumn(
        "_pos", F.col("_mid") - F.shiftleft("_part", _PART_BITS))
    counts = with_part.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_off"))
    offsets = offsets.select("_part", F.coalesce("_off", F.lit(0)).alias("_off"))
    numbered = with_part.join(F.broadcast(offsets), "_part").withColumn(
        "_g", F.col("_off") + F.col("_pos"))
    starts = numbered.groupBy(group_col).agg(F.min("_g").alias("_g0"))
    return (numbered.join(starts, group_col)
            .withColumn(name, (F.col("_g") - F.col("_g0") + 1).cast("int"))
            .drop("_mid", "_part", "_pos", "_off", "_g", "_g0"))
