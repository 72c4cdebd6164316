"""Groups of near-duplicate documents by banded MinHash with Bayesian checks.

Documents are compared by the Jaccard similarity of their distinct five-word
shingles. Equal sets are merged first. Of the rest, documents that agree on a
band of their signature are candidates. Signatures are compared a few hashes
at a time and a candidate is dropped once its similarity is too unlikely to
reach the threshold; what survives is checked on the full shingle sets.

Within a band's bucket each document is first compared with one pivot, so a
bucket of n copies costs n comparisons. Only documents of buckets that still
hold several components are then compared with each other, in square blocks
that spread over tasks and return one link per merged component.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotscope.llm import words as W
from slotscope.operators.components import connected_components
from slotscope.session import saved


#: At most so many sets count as common.
COMMON_SETS = 1000


@dataclass(frozen=True)
class Similarity:
    """What counts as a near duplicate, and how candidates are found.

    With ``bands`` of ``rows`` hashes, a pair at the threshold of 0.85 is
    missed with probability (1 - 0.85 ** 5) ** 25, under one in a million; at a
    threshold of 0.8 it is about one in 20,000.
    ``miss`` is the chance at which the comparison of signatures gives up a
    candidate. ``block`` bounds how many documents one task compares.
    """

    threshold_percent: int = 85
    shingle_words: int = 5
    hashes: int = 128
    bands: int = 25
    rows: int = 5
    batch: int = 32
    miss: float = 1e-5
    block: int = 1024


def shingle_sets(column: pa.Array, size: int) -> Iterator[np.ndarray]:
    """Sorted distinct shingle hashes of each text, lower case for A to Z.

    A text with fewer words than ``size`` has one shingle, its whole sequence
    of words; a text without words has none.
    """
    data, offsets = W.text_bytes(column)
    words, _, first = W.word_hashes(data, offsets, lower=True)
    windows = W.window_hashes(words, size)
    for lo, hi in zip(first[:-1], first[1:]):
        if hi - lo >= size:
            yield np.unique(windows[lo:hi - size + 1])
        else:
            yield W.window_hashes(words[lo:hi], int(hi - lo)) if hi > lo else words[:0]


def multipliers(count: int) -> np.ndarray:
    return np.random.Generator(np.random.PCG64(8)).integers(0, 2**32, count, np.uint32) | np.uint32(1)


def signature(shingles: np.ndarray, factors: np.ndarray) -> np.ndarray:
    """Smallest value of every hash function over the shingles."""
    lowest = np.full(len(factors), 2**32 - 1, np.uint32)
    high = (shingles >> np.uint64(32)).astype(np.uint32)
    for lo in range(0, len(high), 4096):
        values = np.multiply.outer(factors, high[lo:lo + 4096])
        values ^= values >> np.uint32(16)
        values *= np.uint32(0x7FEB352D)
        values ^= values >> np.uint32(15)
        np.minimum(lowest, values.min(axis=1), out=lowest)
    return lowest


def sign(docs: DataFrame, how: Similarity) -> DataFrame:
    """(id, n_shingles, set_hash, signature, band_keys) of every row of (id, text)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        factors = multipliers(how.hashes)
        for batch in W.text_slices(batches, "text"):
            sizes, set_hashes, signatures, keys = [], [], [], []
            for s in shingle_sets(batch.column("text"), how.shingle_words):
                sizes.append(len(s))
                set_hashes.append(s.sum(dtype=np.uint64).tobytes() + W.mix(s).sum(dtype=np.uint64).tobytes())
                signatures.append(signature(s, factors))
            stacked = np.stack(signatures)
            bands = stacked[:, :how.bands * how.rows].astype(np.uint64).reshape(-1, how.bands, how.rows)
            keys = np.broadcast_to(np.arange(how.bands, dtype=np.uint64), bands.shape[:2])
            for r in range(how.rows):
                keys = W.mix(keys * np.uint64(W.BASE) + bands[:, :, r])
            flat = pa.array(keys.reshape(-1).view(np.int64))
            ends = pa.array(np.arange(len(sizes) + 1, dtype=np.int32) * how.bands)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(sizes, pa.int64()), pa.array(set_hashes, pa.binary()),
                 pa.array([x.tobytes() for x in signatures], pa.binary()),
                 pa.ListArray.from_arrays(ends, flat)],
                names=["id", "n_shingles", "set_hash", "signature", "band_keys"])

    return docs.mapInArrow(run, f"id {docs.schema['id'].dataType.simpleString()}, n_shingles long, "
                                "set_hash binary, signature binary, band_keys array<long>")


def least_matches(how: Similarity) -> list[tuple[int, int]]:
    """(hashes compared, matches needed to go on) for each batch of hashes.

    After m matches in n hashes and a uniform prior, the similarity exceeds t
    with probability P(Binomial(n + 1, t) <= m). Below ``miss`` the pair goes.
    """
    t = how.threshold_percent / 100
    needed = []
    for n in range(how.batch, how.hashes + 1, how.batch):
        tail, m = 0.0, -1
        while tail < how.miss:
            m += 1
            tail += math.comb(n + 1, m) * t ** m * (1 - t) ** (n + 1 - m)
        needed.append((n, m))
    return needed


def near(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    """Whether two sorted sets reach the threshold, decided in whole numbers."""
    if 100 * min(len(a), len(b)) < percent * max(len(a), len(b)):
        return False
    both = np.concatenate([a, b])
    both.sort()
    shared = int((both[1:] == both[:-1]).sum())
    return 100 * shared >= percent * (len(both) - shared)


def check_pairs(pairs: DataFrame, how: Similarity) -> DataFrame:
    """Keep the pairs (a, b) whose signatures, then shingle sets, are near enough."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        steps = least_matches(how)
        for batch in batches:
            if not batch.num_rows:
                continue
            left, right = (np.stack([np.frombuffer(x.as_py(), np.uint32) for x in batch.column(c)])
                           for c in ("signature_a", "signature_b"))
            alive = np.arange(batch.num_rows)
            matches, done = np.zeros(batch.num_rows, np.int64), 0
            for n, least in steps:
                matches[alive] += (left[alive, done:n] == right[alive, done:n]).sum(axis=1)
                alive, done = alive[matches[alive] >= least], n
            sets_a, sets_b = batch.column("set_a"), batch.column("set_b")
            good = [i for i in alive.tolist() if near(
                np.frombuffer(sets_a[i].as_py(), np.uint64), np.frombuffer(sets_b[i].as_py(), np.uint64),
                how.threshold_percent)]
            yield batch.select(["a", "b"]).take(pa.array(good, pa.int64()))

    kind = pairs.schema["a"].dataType.simpleString()
    return pairs.mapInArrow(run, f"a {kind}, b {kind}")


def check_block(how: Similarity):
    """A function on the documents of one block, for ``applyInArrow``.

    Rows of side 0 are compared with those of side 1, or with each other if
    there is no side 1. Documents whose components the block has already
    linked are skipped, so the number of links stays below that of documents.
    """

    def run(block: pa.Table) -> pa.Table:
        steps = least_matches(how)
        ids = block["id"].to_pylist()
        signs = np.stack([np.frombuffer(x.as_py(), np.uint32) for x in block["signature"]])
        keys = np.stack([np.asarray(x.as_py(), np.int64) for x in block["band_keys"]])
        sets = [np.frombuffer(x.as_py(), np.uint64) for x in block["shingles"]]
        sizes = np.array([len(s) for s in sets])
        side = block["side"].to_numpy()
        _, group = np.unique(np.array(block["component"].to_pylist()), return_inverse=True)
        across, links = bool(side.any()), []
        for i in np.flatnonzero(side == 0) if across else range(len(ids)):
            rest = np.flatnonzero(side == 1) if across else np.arange(i + 1, len(ids))
            rest = rest[group[rest] != group[i]]
            rest = rest[100 * np.minimum(sizes[rest], sizes[i])
                        >= how.threshold_percent * np.maximum(sizes[rest], sizes[i])]
            rest = rest[(keys[rest] == keys[i]).any(axis=1)]
            matches, done = np.zeros(len(rest), np.int64), 0
            for n, least in steps:
                matches += (signs[rest, done:n] == signs[i, done:n]).sum(axis=1)
                stay = matches >= least
                rest, matches, done = rest[stay], matches[stay], n
            for j in rest[np.argsort(-matches, kind="stable")]:
                if group[i] != group[j] and near(sets[i], sets[j], how.threshold_percent):
                    links.append((ids[i], ids[j]))
                    group[group == group[j]] = group[i]
        kind = block.schema.field("id").type
        return pa.table({"a": pa.array([x for x, _ in links], kind), "b": pa.array([x for _, x in links], kind)})

    return run


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                    how: Similarity = Similarity()) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) for every row of ``docs``.

    ``component_id`` is the smallest id reachable over links, and ``kept`` says
    whether it is the document's own. Other columns of ``docs`` are ignored.
    Texts that are null or have no words have no shingles and no links. Rows
    with a null id are kept with a null component. Rows that repeat an id
    share one component. An empty table gives an empty result.
    """
    signed = saved(sign(docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text")), how))
    usable = signed.where("n_shingles > 0 and id is not null")
    first = saved(usable.groupBy("set_hash", "n_shingles").agg(F.min("id").alias("class"), F.count(F.lit(1)).alias("n")))
    classes = with_classes(usable.select("id", "set_hash", "n_shingles"), first, signed.count())
    distinct = usable.join(first.select(F.col("class").alias("id"), "set_hash", "n_shingles"),
                           ["id", "set_hash", "n_shingles"])
    banded = distinct.select("id", F.explode("band_keys").alias("key"))
    pivots = banded.groupBy("key").agg(F.min("id").alias("pivot"), F.max("id").alias("last")) \
        .where("pivot < last").select("key", "pivot")
    members = saved(banded.join(pivots, "key").distinct())

    candidates = members.select("id").distinct()
    rows = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text")).join(candidates, "id")
    sets = with_sets(rows, how)
    known = saved(distinct.join(candidates, "id").select("id", "set_hash", "signature", "band_keys")
                  .join(sets, ["id", "set_hash"]).dropDuplicates(["id", "set_hash"]))

    stars = members.where("id != pivot").select("id", "pivot").distinct()

    def side(end: str) -> DataFrame:
        return known.select(F.col("id").alias(end), F.col("signature").alias(f"signature_{end}"),
                            F.col("shingles").alias(f"set_{end}"))

    pairs = stars.select(F.col("pivot").alias("a"), F.col("id").alias("b"))
    links = saved(check_pairs(pairs.join(side("a"), "a").join(side("b"), "b"), how))
    found = connected_components(links)
    rest = saved(leftovers(members, found, known, how))
    same = classes.where("id != class").select(F.col("class").alias("a"), F.col("id").alias("b"))
    final = connected_components(links.unionByName(rest).unionByName(same))
    return signed.join(final.withColumnRenamed("node", "id"), "id", "left").select(
        F.col("id").alias("doc_id"), "n_shingles", F.coalesce("component", "id").alias("component_id"),
        F.coalesce(F.col("component") == F.col("id"), F.lit(True)).alias("kept"))


def with_classes(rows: DataFrame, first: DataFrame, total: int) -> DataFrame:
    """(id, class) of each row, ``class`` being the smallest id with the same set.

    Sets that make up over a thousandth of all rows are at most a thousand, so they
    are broadcast. Their copies stay where they are, instead of meeting in one task.
    """
    key = ["set_hash", "n_shingles"]
    common = first.where(F.col("n") * COMMON_SETS > total).select(*key, F.col("class").alias("common"))
    marked = rows.join(F.broadcast(common), key, "left")
    rest = marked.where("common is null").select("id", *key).join(first.select(*key, "class"), key)
    return marked.where("common is not null").select("id", F.col("common").alias("class")).unionByName(
        rest.select("id", "class"))


def with_sets(docs: DataFrame, how: Similarity) -> DataFrame:
    """(id, set_hash, shingles) of each row, the shingles as packed 64-bit numbers."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in W.text_slices(batches, "text"):
            sets = list(shingle_sets(batch.column("text"), how.shingle_words))
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"),
                 pa.array([s.sum(dtype=np.uint64).tobytes() + W.mix(s).sum(dtype=np.uint64).tobytes()
                           for s in sets], pa.binary()),
                 pa.array([s.tobytes() for s in sets], pa.binary())],
                names=["id", "set_hash", "shingles"])

    return docs.mapInArrow(run, f"id {docs.schema['id'].dataType.simpleString()}, set_hash binary, "
                                "shingles binary")


def leftovers(members: DataFrame, found: DataFrame, known: DataFrame, how: Similarity) -> DataFrame:
    """Links between components that share a bucket but weren't linked over its pivot.

    Buckets that share documents form a group. A group's documents are dealt
    into blocks, and each pair of blocks is compared by one task.
    """
    placed = members.join(found.withColumnRenamed("node", "id"), "id", "left") \
        .withColumn("component", F.coalesce("component", "id"))
    mixed = placed.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high")) \
        .where("low != high").select("key")
    open_members = saved(placed.join(mixed, "key").select("id", "pivot", "component").distinct())
    groups = connected_components(open_members, "id", "pivot").withColumnRenamed("component", "group")
    docs = open_members.select("id", "component").distinct().join(
        groups.withColumnRenamed("node", "id"), "id")
    counts = groups.groupBy("group").agg(F.ceil(F.count(F.lit(1)) / how.block).cast("int").alias("blocks"))
    dealt = docs.join(counts, "group").withColumn("own", F.pmod(F.xxhash64("id"), "blocks").cast("int"))
    spread = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
        "id", "component", "group", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"),
        (F.col("own") > F.col("other")).cast("int").alias("side"))
    kind = known.schema["id"].dataType.simpleString()
    return spread.join(known, "id").groupBy("group", "i", "j").applyInArrow(
        check_block(how), f"a {kind}, b {kind}")
