"""Selection of documents so that each source reaches a target weight.

A document may belong to several sources. Documents with the same sources form
one pattern, and a small flow network routes each pattern's words to the quotas
of its sources: first every document once, then again at a higher cost. Within a
pattern documents are then taken in a seeded order until its share is full.
"""

from __future__ import annotations

from collections import deque

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Documents per part; the part in which a share fills up is packed by one task.
DOCS_PER_PART = 2_000
MAX_PATTERNS = 100_000
#: Marks the start of a path; a source's name may be null, so None can't.
START = object()


def capped_targets(sizes: dict, weights: dict, total: float, limit: float) -> dict:
    """Shares of ``total`` by weight, none above ``limit`` times the source's size.

    What a capped source can't take goes to the others by weight, until none is above.
    """
    targets, open_sources, left = {}, [s for s in sizes if sizes[s] > 0], float(total)
    targets.update({s: 0.0 for s in sizes if sizes[s] <= 0})
    while open_sources:
        whole = sum(weights[s] for s in open_sources)
        full = [s for s in open_sources if left * weights[s] / whole > limit * sizes[s]]
        if not full:
            return targets | {s: left * weights[s] / whole for s in open_sources}
        for s in full:
            targets[s] = float(limit * sizes[s])
        left -= sum(targets[s] for s in full)
        open_sources = [s for s in open_sources if s not in full]
    return targets


def route(patterns: dict[tuple, int], quotas: dict, repeats: int) -> dict[tuple, int]:
    """Words to take from each pattern so that quotas fill at least repetition cost.

    ``patterns`` maps the sources of a group of documents to its words. Each
    further use of a group's words costs more than the last, the same for all
    groups. The cheapest flow thus opens one use after the other, and each time
    sends what fits along shortest augmenting paths.
    """
    flow = {p: {s: 0 for s in p} for p in patterns}
    users = {s: [p for p in patterns if s in p] for s in quotas}
    left, free = dict(quotas), {p: 0 for p in patterns}

    def path(start: tuple) -> list | None:
        came, queue = {start: START}, deque([start])
        while queue:
            node = queue.popleft()
            for s in node:
                if s in came:
                    continue
                came[s] = node
                if left[s] > 0:
                    steps = [s]
                    while came[steps[-1]] is not START:
                        steps.append(came[steps[-1]])
                    return steps[::-1]
                for p in users[s]:
                    if p not in came and flow[p][s] > 0:
                        came[p] = s
                        queue.append(p)
        return None

    for _ in range(repeats):
        for p, size in patterns.items():
            free[p] += size
            while free[p] > 0 and (steps := path(p)):
                back = [flow[steps[i + 1]][steps[i]] for i in range(1, len(steps) - 1, 2)]
                amount = min(free[p], left[steps[-1]], *back)
                for i in range(0, len(steps) - 1, 2):
                    flow[steps[i]][steps[i + 1]] += amount
                    if i:
                        flow[steps[i]][steps[i - 1]] -= amount
                free[p] -= amount
                left[steps[-1]] -= amount
    return {p: sum(f.values()) for p, f in flow.items()}


def pack(docs: pd.DataFrame) -> pd.DataFrame:
    """Take documents in order while they fit into ``room``, then one more if that comes nearer."""
    docs = docs.sort_values(["order", "id"], na_position="last")
    room, taken, skipped = int(docs["room"].iloc[0]), [], []
    for size in docs["size"]:
        taken.append(size <= room)
        room -= size if taken[-1] else 0
        skipped.append(None if taken[-1] else size)
    nearest = min((s for s in skipped if s is not None), default=None)
    if nearest is not None and nearest - room < room:
        taken[skipped.index(nearest)] = True
    return docs.assign(taken=taken)[["pattern", "id", "taken"]]


def mix_sources(docs: DataFrame, doc_id: str, size: str, sources: str, quotas: dict, repeats: int = 2,
                seed: int = 0, copies: str = "copies") -> DataFrame:
    """``docs`` with the number of ``copies`` of each document that the mix takes.

    ``size`` is a column of words and ``sources`` one of arrays of source names,
    a null name being a source of its own. ``quotas`` maps names to words. No
    document is taken more than ``repeats`` times. Which ones are taken depends
    only on ids, sizes, quotas and ``seed``. Rows that share an id are taken or
    left together. Rows without words or sources have no copies. All rows and
    columns stay; a column already named ``copies`` is replaced. The
    combinations of sources are gathered on the driver and broadcast, at most
    MAX_PATTERNS.
    """
    docs = docs.drop(copies)
    names = F.array_sort(F.array_distinct(F.col(sources)))
    keyed = docs.withColumns({
        "_pattern": F.to_json(F.struct(names.alias("s"))), "_size": F.coalesce(F.col(size), F.lit(0)).cast("long"),
        "_order": F.xxhash64(F.lit(seed), doc_id)})
    found = keyed.where(F.size(sources) > 0).groupBy("_pattern").agg(
        F.first(names).alias("s"), F.sum("_size").alias("words"), F.count(F.lit(1)).alias("docs")) \
        .limit(MAX_PATTERNS + 1).collect()
    if len(found) > MAX_PATTERNS:
        raise ValueError(f"documents have over {MAX_PATTERNS} combinations of sources")
    found.sort(key=lambda r: r["_pattern"])
    patterns = {tuple(r["s"]): r["words"] for r in found}
    known = {s: int(round(quotas.get(s, 0))) for p in patterns for s in p}
    take = route(patterns, known, repeats)
    shares = [(r["_pattern"], max(1, r["docs"] // DOCS_PER_PART),
               take[tuple(r["s"])] // max(1, r["words"]), take[tuple(r["s"])] % max(1, r["words"])) for r in found]
    spark = docs.sparkSession
    shares = spark.createDataFrame(shares, "_pattern string, _parts long, _whole long, _rest long")
    parted = keyed.join(F.broadcast(shares), "_pattern", "left").withColumn(
        "_part", F.pmod(F.xxhash64(F.lit("part"), "_order"), "_parts"))

    sums = parted.where("_rest > 0").groupBy("_pattern", "_part", "_rest").agg(F.sum("_size").alias("words"))
    so_far = Window.partitionBy("_pattern").orderBy("_part").rowsBetween(Window.unboundedPreceding, 0)
    sums = sums.withColumn("upto", F.sum("words").over(so_far)).select(
        "_pattern", "_part", (F.col("upto") <= F.col("_rest")).alias("_inside"),
        (F.col("_rest") - F.col("upto") + F.col("words")).alias("_room")).where("_room > 0")
    edge = parted.join(sums.where("not _inside"), ["_pattern", "_part"]).groupBy(
        F.col("_pattern").alias("pattern"), F.col(doc_id).alias("id"), F.col("_order").alias("order")).agg(
        F.sum("_size").alias("size"), F.first("_room").alias("room"))
    kind = docs.schema[doc_id].dataType.simpleString()
    packed = edge.groupBy("pattern").applyInPandas(pack, f"pattern string, id {kind}, taken boolean").where("taken") \
        .select(F.col("pattern").alias("_pattern"), F.col("id").alias("_id"), "taken")
    chosen = parted.join(sums.where("_inside").select("_pattern", "_part", "_inside"), ["_pattern", "_part"], "left")
    chosen = chosen.join(packed, (chosen["_pattern"] == packed["_pattern"])
                         & chosen[doc_id].eqNullSafe(packed["_id"]), "left")
    extra = F.coalesce("_inside", "taken", F.lit(False)).cast("long")
    return chosen.select(*docs.columns, F.when(F.col("_size") > 0, F.coalesce("_whole", F.lit(0)) + extra)
                         .otherwise(0).cast("long").alias(copies))
