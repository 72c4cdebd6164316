"""Connected components of an undirected graph."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Links that one task joins up at a time, at about 100 bytes of memory each.
LINKS_PER_TASK = 2_000_000


def connected_components(links: DataFrame, a: str = "a", b: str = "b",
                         links_per_task: int = LINKS_PER_TASK) -> DataFrame:
    """(node, component) for each node of the links; component is its smallest node.

    Links are dealt to as many tasks as their number asks for. Each task joins
    up its own links and keeps one link per node, to the smallest node that it
    can reach. If there was more than one task, a large-star round then links
    each node's larger neighbours to its smallest one, a small-star round does
    so for the smaller ones, and the links are dealt again, until nothing
    changes. Rounds grow with the logarithm of the graph's size, not with its
    diameter, and a node's links are never gathered: their minimum is
    aggregated and joined back. Links with a null end or with two equal ends
    are ignored. ``links`` is read twice, so pass a checkpoint if it is costly.
    """
    edges = links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).where(
        F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col(a) != F.col(b)))
    before = None
    while (tasks := math.ceil(edges.count() / links_per_task)) > 1:
        forest = edges.repartition(tasks).mapInArrow(join_up, edges.schema).checkpoint()
        edges = _star_round(forest).checkpoint()
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    else:
        edges = edges.repartition(1).mapInArrow(join_up, edges.schema)
    # A root has no link of its own; each of its nodes names it, and one of them is enough.
    return edges.select(F.explode(F.array(F.struct(F.col("u").alias("node"), F.col("v").alias("component")),
                                          F.struct(F.col("v").alias("node"), F.col("v").alias("component"))))
                        .alias("x")).select("x.*").distinct()


def join_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace links (u, v) by one link from each node to the smallest that it reaches."""
    found = [batch for batch in batches if batch.num_rows]
    if not found:
        return
    table = pa.Table.from_batches(found)
    nodes = pc.unique(pa.chunked_array([*table["u"].chunks, *table["v"].chunks]))
    nodes = nodes.take(pc.sort_indices(nodes))
    u, v = (pc.index_in(table[c], nodes).to_numpy() for c in ("u", "v"))
    root = np.arange(len(nodes))
    while len(u):
        high, low = np.maximum(root[u], root[v]), np.minimum(root[u], root[v])
        apart = high != low
        u, v = u[apart], v[apart]
        np.minimum.at(root, high[apart], low[apart])
        while (up := root[root]).tobytes() != root.tobytes():
            root = up
    own = np.flatnonzero(root != np.arange(len(nodes)))
    yield pa.RecordBatch.from_arrays([nodes.take(pa.array(own)), nodes.take(pa.array(root[own]))],
                                     names=["u", "v"])


def _star_round(edges: DataFrame) -> DataFrame:
    """One large-star and one small-star round over links u > v."""
    both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    lowest = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    large = both.join(lowest, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    lowest = large.groupBy("u").agg(F.min("v").alias("m"))
    small = large.join(lowest, "u").where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return small.unionByName(lowest.select("u", F.col("m").alias("v"))).distinct()
