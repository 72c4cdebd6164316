"""Exact rank selection per group, without gathering a group in one task.

The p-th percentile of a group of n values is the value at rank ceil(p * n)
of the ascending values. Sorting each group in one task does not scale when
one group (a scheduled pattern, a busy project) holds a large share of all
rows, so this operator selects ranks by radix refinement instead:

1. one aggregation gives each group's n, minimum and maximum;
2. values are offset by the group minimum, and each pass counts values per
   (group, target, 16-bit digit) with map-side partial aggregation;
3. a cumulative count over at most 65,536 digits per target picks the digit
   holding the wanted rank, which fixes the next 16 bits of the answer.

Each pass after the first only reads values whose higher digits match the
chosen prefix (an equi-join on group and prefix). The target side holds a
few rows per group; adaptive execution broadcasts it when it is small and
splits a skewed partition of the value side otherwise. Values below 2^32
above the group minimum need two passes.
"""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DIGIT_BITS = 16


def rank_of(p: float, n: Column) -> Column:
    """ceil(p * n) computed exactly in integers, at least 1."""
    frac = Fraction(str(p))
    num, den = frac.numerator, frac.denominator
    k = F.floor((n * F.lit(num) + F.lit(den - 1)) / F.lit(den))
    return F.greatest(k, F.lit(1)).cast("bigint")


def exact_percentiles(df: DataFrame, keys: Sequence[str], value: str,
                      probs: dict[str, float]) -> DataFrame:
    """Per group: n, min, max and, for each name in ``probs``, the value at
    rank ceil(p * n). Null values are ignored."""
    keys = list(keys)
    # The (key, value) pairs are written once; every later step reads them
    # instead of recomputing the input.
    vals = df.select(*keys, F.col(value).cast("bigint").alias("_v")).where(
        F.col("_v").isNotNull()).checkpoint()
    stats = vals.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), F.min("_v").alias("_lo"),
                                    F.max("_v").alias("_hi")).checkpoint()
    names = list(probs)
    targets = stats.select(
        *keys, "_lo",
        F.explode(F.array(*[F.struct(F.lit(i).alias("t"), rank_of(probs[nm], F.col("n")).alias("r"))
                            for i, nm in enumerate(names)])).alias("_t"))
    targets = targets.select(*keys, "_lo", F.col("_t.t").alias("_tid"), F.col("_t.r").alias("_r"),
                             F.lit(0).cast("bigint").alias("_prefix"))
    span = stats.agg(F.max(F.col("_hi") - F.col("_lo"))).first()[0] or 0
    passes = max(1, -(-int(span).bit_length() // DIGIT_BITS))
    offs = vals.join(stats.select(*keys, "_lo"), keys).select(
        *keys, (F.col("_v") - F.col("_lo")).alias("_u"))
    mask = (1 << DIGIT_BITS) - 1
    for i in reversed(range(passes)):
        shift = i * DIGIT_BITS
        cand = offs.withColumn("_prefix", F.shiftright("_u", shift + DIGIT_BITS))
        hist = (cand.join(targets.select(*keys, "_tid", "_prefix"), keys + ["_prefix"])
                .groupBy(*keys, "_tid", "_prefix",
                         F.shiftright("_u", shift).bitwiseAND(F.lit(mask)).alias("_d"))
                .agg(F.count(F.lit(1)).alias("_c")))
        w = Window.partitionBy(*keys, "_tid").orderBy("_d")
        hist = hist.withColumn("_cum", F.sum("_c").over(w))
        chosen = (hist.join(targets.select(*keys, "_tid", "_r", "_lo"), keys + ["_tid"])
                  .where((F.col("_cum") - F.col("_c") < F.col("_r")) & (F.col("_r") <= F.col("_cum"))))
        targets = chosen.select(
            *keys, "_lo", "_tid", (F.col("_r") - (F.col("_cum") - F.col("_c"))).alias("_r"),
            (F.shiftleft("_prefix", DIGIT_BITS) + F.col("_d")).alias("_prefix")).checkpoint()
    picked = targets.groupBy(*keys).pivot("_tid", list(range(len(names)))).agg(
        F.first(F.col("_lo") + F.col("_prefix")))
    for i, nm in enumerate(names):
        picked = picked.withColumnRenamed(str(i), nm)
    return stats.select(*keys, "n", F.col("_lo").alias("min"), F.col("_hi").alias("max")).join(
        picked, keys)
