"""Nearest vectors by cosine, found by counting collisions of projections.

Every vector is projected on random lines, and each line keeps its vectors in
sorted order. A query looks at a window around its own value on every line and
widens all windows step by step. Vectors that lie in enough windows are compared
with the query exactly. Vectors and queries are dealt into blocks, and each pair
of blocks is searched by one task.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Collisions:
    """``lines`` projections; vectors in ``share`` of the windows are compared.

    Windows start at ``width`` (for vectors of length one) and grow by ``growth``
    until ``verified`` of a block's vectors, ``least`` at any rate, have been found.
    """

    lines: int = 96
    share: float = 0.6
    width: float = 0.07
    growth: float = 1.15
    verified: float = 0.12
    least: int = 200
    vectors_per_block: int = 16_384
    queries_per_block: int = 4_096


def usable(vector: Column) -> Column:
    """Whether all parts are finite numbers and not all are zero."""
    number = vector.cast("array<double>")
    return F.coalesce(F.forall(number, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
                      & F.exists(number, lambda x: x != 0), F.lit(False))


def numbers(count: int) -> Column:
    return F.sequence(F.lit(0).cast("long"), F.lit(count - 1).cast("long"))


def search(vectors: np.ndarray, queries: np.ndarray, how: Collisions) -> list[np.ndarray]:
    """For each query, the rows of ``vectors`` that collide often enough."""
    lines = np.random.Generator(np.random.PCG64(4)).standard_normal((how.lines, vectors.shape[1]))
    lines /= np.sqrt(vectors.shape[1])
    placed = lines @ (vectors / np.linalg.norm(vectors, axis=1, keepdims=True)).T
    order = np.argsort(placed, axis=1, kind="stable")
    placed = np.take_along_axis(placed, order, axis=1)
    centres = lines @ (queries / np.linalg.norm(queries, axis=1, keepdims=True)).T
    enough = min(len(vectors), max(how.least, int(how.verified * len(vectors))))
    widths = how.width * how.growth ** np.arange(math.ceil(math.log(100 / how.width, how.growth)))
    found = []
    for first in range(0, len(queries), 256):
        around = centres[:, first:first + 256, None]
        low, high = (np.stack([np.searchsorted(line, edge, side) for line, edge in zip(placed, edges)], axis=-1)
                     .astype(np.int32) for edges, side in ((around - widths, "left"), (around + widths, "right")))
        for lower, upper in zip(low, high):
            entered = [row[a:b] for row, a, b in zip(order, lower[0], upper[0])]
            counts = np.bincount(np.concatenate(entered), minlength=len(vectors))
            for step in range(1, len(widths)):
                if np.count_nonzero(counts >= how.share * how.lines) >= enough:
                    break
                entered = [row[a:b] for row, a, b in zip(order, lower[step], lower[step - 1])]
                entered += [row[a:b] for row, a, b in zip(order, upper[step - 1], upper[step])]
                counts += np.bincount(np.concatenate(entered), minlength=len(vectors))
            found.append(np.flatnonzero(counts >= how.share * how.lines))
    return found


def nearest(rows: DataFrame, vec_id: str, vector: str, is_query: Column, k: int = 5,
            how: Collisions = Collisions()) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` nearest vectors of each query row.

    ``score`` is the cosine of the original vectors in double precision; ties go
    to the smaller id. A query never finds its own id. Repeated rows count once,
    and an id with several vectors has the best score of any of them. Vectors
    that are null, empty or all zero, or hold null or non-finite parts, take no
    part, and only vectors of equal length are compared. The search is approximate once a block
    holds more than ``least`` vectors. Other columns are ignored.
    """
    kept = rows.where(usable(F.col(vector)) & F.col(vec_id).isNotNull()).select(
        F.col(vec_id).alias("id"), F.col(vector).cast("array<double>").alias("v"),
        F.coalesce(is_query, F.lit(False)).alias("asks"))
    totals = kept.agg(F.count(F.lit(1)), F.count_if("asks")).first()
    blocks = max(1, math.ceil(totals[0] / how.vectors_per_block))
    turns = max(1, math.ceil(totals[1] / how.queries_per_block))
    own = kept.groupBy("id", "v").agg(F.bool_or("asks").alias("asks")).withColumn("own", F.xxhash64("id", "v"))

    def place(asks: bool, block: Column, turn: Column) -> Column:
        return F.struct(F.lit(asks).alias("asks"), block.alias("block"), turn.alias("turn"))

    stored = F.transform(numbers(turns), lambda turn: place(False, F.pmod("own", F.lit(blocks)), turn))
    asking = F.transform(numbers(blocks), lambda block: place(True, block, F.pmod("own", F.lit(turns))))
    dealt = own.select("id", "v", F.explode(F.when(F.col("asks"), F.concat(stored, asking)).otherwise(stored))
                       .alias("place")).select("id", "v", "place.*")
    kind = rows.schema[vec_id].dataType.simpleString()

    def run(block: pa.Table) -> pa.Table:
        asks = block["asks"].to_numpy()
        values = block["v"].combine_chunks().flatten().to_numpy().reshape(block.num_rows, -1)
        ids = block["id"].combine_chunks()
        order = np.argsort(np.array(ids.to_pylist()), kind="stable")
        order, asked = order[~asks[order]], np.flatnonzero(asks)
        stored, found = values[order], {"query": [], "row": [], "score": []}
        if len(order) and len(asked):
            lengths = np.sqrt((stored * stored).sum(axis=1))
            same = ids.take(pa.array(order)).to_pylist()
            for q, near in zip(asked, search(stored, values[asked], how)):
                scores = (stored[near] * values[q]).sum(axis=1) / (
                    lengths[near] * np.sqrt((values[q] * values[q]).sum()))
                best, seen = [], {ids[int(q)].as_py()}
                for i in np.argsort(-scores, kind="stable"):
                    if len(best) == k:
                        break
                    if same[near[i]] not in seen:
                        seen.add(same[near[i]])
                        best.append(i)
                found["query"] += [int(q)] * len(best)
                found["row"] += order[near[best]].tolist()
                found["score"] += scores[best].tolist()
        return pa.table({"query_id": ids.take(pa.array(found["query"], pa.int64())),
                         "vec_id": ids.take(pa.array(found["row"], pa.int64())),
                         "score": pa.array(found["score"], pa.float64())})

    hits = dealt.groupBy(F.size("v"), "block", "turn").applyInArrow(
        run, f"query_id {kind}, vec_id {kind}, score double") \
        .groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return hits.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
