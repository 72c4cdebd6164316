"""Assignment of rows to shards by jump consistent hashing."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Rows that one task numbers at a time.
ROWS_PER_PART = 200_000


def jump_hash(keys: np.ndarray, shards: int) -> np.ndarray:
    """Shard of each 64-bit key, without a table of shards.

    Each key jumps ahead through the shard numbers; the last jump that lands
    below ``shards`` gives its shard. One more shard therefore moves only the
    keys whose next jump lands on it.
    """
    state = keys.astype(np.uint64)
    shard, ahead = np.zeros(len(state), np.int64), np.zeros(len(state), np.int64)
    active = np.arange(len(state))
    while len(active):
        shard[active] = ahead[active]
        state[active] = state[active] * np.uint64(2862933555777941757) + np.uint64(1)
        ahead[active] = ((shard[active] + 1) * (2.0**31 / ((state[active] >> np.uint64(33)) + np.uint64(1))
                                                .astype(np.float64))).astype(np.int64)
        active = active[ahead[active] < shards]
    return shard


def shard_of(key: Column, shards: int) -> Column:
    """Shard number, from 0, of a key of any type; null is a key like others."""
    if shards < 1:
        raise ValueError("shards must be at least 1")

    @F.pandas_udf("int")
    def place(keys: pd.Series) -> pd.Series:
        return pd.Series(jump_hash(keys.to_numpy(np.int64).view(np.uint64), shards).astype(np.int32))

    return place(F.xxhash64(key))


def assign_shards(rows: DataFrame, key: str, shards: int, rows_per_part: int = ROWS_PER_PART) -> DataFrame:
    """``rows`` with their ``shard``, gapless ``slot`` in it and ``grown_shard`` with one shard more.

    The key and the number of shards alone decide the shard. Slots follow a hash
    of the key. A shard is numbered in parts: counts of the parts give each one
    its first slot, so no task sorts a whole shard. Columns of ``rows`` with
    these names are replaced. Rows with equal keys share a shard.
    """
    rows = rows.drop("shard", "slot", "grown_shard")
    parts = max(1, rows.count() // (shards * rows_per_part))
    placed = rows.withColumns({
        "shard": shard_of(F.col(key), shards), "grown_shard": shard_of(F.col(key), shards + 1),
        "_part": F.pmod(F.xxhash64(F.lit("part"), key), F.lit(parts)).cast("int")})
    counts = placed.groupBy("shard", "_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy("shard").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("shard", "_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_from"))
    inside = Window.partitionBy("shard", "_part").orderBy(F.xxhash64(key), key)
    return placed.withColumn("_at", F.row_number().over(inside)).join(offsets, ["shard", "_part"]).select(
        *rows.columns, "shard", (F.col("_from") + F.col("_at") - 1).alias("slot"), "grown_shard")
