"""Ranked lexical search by the best position algorithm.

Every document keeps the terms that some query asks for. A task holds such
documents in blocks. Within a block each term has an impact list: its documents
from the highest impact down. A search reads the lists from the top. A document
met in one list is scored at once by direct access to its places in all others,
and those places count as seen too. The best position of a list is the last one
up to which all are seen, so no document that is still unseen can have more than
the impacts at the best positions together. As soon as the k-th best score is
above that sum, the block has nothing better. The best documents of all tasks
are then ranked together.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from slotscope.llm import words as W
from slotscope.session import saved

#: Terms of queries that one pass over the documents looks for, repeats between queries counted.
TERMS_PER_PASS = 1_000_000
#: Places in impact lists that a task holds at a time.
BLOCK_PLACES = 2_000_000


def search_terms(texts: DataFrame, query_id: str, text: str) -> DataFrame:
    """(id, terms) of each query, the distinct terms as hashes. Rows that share an id form one query."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in W.text_slices(batches, "text"):
            hashes, first = W.term_hashes(*W.text_bytes(batch.column("text")))
            lists = pa.ListArray.from_arrays(pa.array(first, pa.int32()), pa.array(hashes.view(np.int64)))
            yield pa.RecordBatch.from_arrays([batch.column("id"), lists], names=["id", "terms"])

    named = texts.select(F.col(query_id).alias("id"), F.col(text).alias("text"))
    kind = named.schema["id"].dataType.simpleString()
    return named.mapInArrow(run, f"id {kind}, terms array<long>").groupBy("id").agg(
        F.array_distinct(F.flatten(F.collect_list("terms"))).alias("terms"))


def postings(docs: DataFrame, known: np.ndarray) -> DataFrame:
    """(id, n_terms, terms, counts) of each document; ``terms`` are places in the sorted ``known`` hashes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in W.text_slices(batches, "text"):
            hashes, first = W.term_hashes(*W.text_bytes(batch.column("text")))
            places = np.minimum(np.searchsorted(known, hashes), max(0, len(known) - 1))
            found = np.flatnonzero(known[places] == hashes) if len(known) else places[:0]
            rows = np.searchsorted(first, found, "right") - 1
            keys, counts = np.unique(rows * len(known) + places[found], return_counts=True)
            ends = np.searchsorted(keys, np.arange(batch.num_rows + 1) * len(known)).astype(np.int32)
            yield pa.RecordBatch.from_arrays([
                batch.column("id"), pa.array(np.diff(first), pa.int64()),
                pa.ListArray.from_arrays(pa.array(ends), pa.array(keys % max(1, len(known)), pa.int32())),
                pa.ListArray.from_arrays(pa.array(ends), pa.array(counts, pa.int32()))],
                names=["id", "n_terms", "terms", "counts"])

    return docs.mapInArrow(run, f"id {docs.schema['id'].dataType.simpleString()}, n_terms long, "
                                "terms array<int>, counts array<int>")


def ranges(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """All whole numbers from each start up to its end, one range after the other."""
    sizes = ends - starts
    return np.arange(sizes.sum()) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes)


class ImpactLists:
    """The impact lists of a block of documents."""

    def __init__(self, ids: list, lengths: np.ndarray, sizes: np.ndarray, terms: np.ndarray, counts: np.ndarray,
                 weights: np.ndarray, n_docs: int, n_terms: int):
        self.ids, self.terms = ids, terms
        self.first = np.concatenate([[0], np.cumsum(sizes)])
        doc = np.repeat(np.arange(len(ids)), sizes)
        norm = 100 - 90 + 90 * lengths * n_docs // n_terms
        self.impacts = weights[terms] * (1_000_000_000 * counts // (1000 * counts + 8 * norm[doc]))
        order = np.lexsort((-self.impacts, terms))
        self.place = np.empty(len(order), np.int64)
        self.place[order] = np.arange(len(order))
        self.docs, self.falling = doc[order], self.impacts[order]
        self.begin = np.searchsorted(terms[order], np.arange(len(weights) + 1))

    def search(self, terms: np.ndarray, k: int, best: list[tuple]) -> list[tuple]:
        """The k first of ``best`` and this block's documents, as (-score, id)."""
        terms = terms[self.begin[terms] < self.begin[terms + 1]]
        at, end = self.begin[terms], self.begin[terms + 1]
        asked = np.zeros(len(self.begin), bool)
        asked[terms] = True
        flags, scored, step = bytearray(len(self.docs)), np.zeros(len(self.ids), bool), 2 * k
        seen = np.frombuffer(flags, np.uint8)
        while len(at):
            docs = self.docs[ranges(at, np.minimum(at + step, end))]
            docs = np.unique(docs[~scored[docs]])
            scored[docs] = True
            own = ranges(self.first[docs], self.first[docs + 1])
            hits = asked[self.terms[own]]
            seen[self.place[own[hits]]] = 1
            sums = np.concatenate([[0], np.cumsum(self.impacts[own] * hits)])
            ends = np.cumsum(self.first[docs + 1] - self.first[docs])
            scores = sums[ends] - sums[np.concatenate([[0], ends[:-1]])]
            least = max(1, -best[-1][0] if len(best) == k else 1,
                        int(np.partition(scores, -k)[-k]) if len(scores) > k else 1)
            new = np.flatnonzero(scores >= least)
            best = sorted([*best, *((-int(scores[i]), self.ids[docs[i]]) for i in new)])[:k]
            unseen = [flags.find(0, a, e) for a, e in zip(at.tolist(), end.tolist())]
            at = np.where(np.array(unseen) < 0, end, unseen)
            if len(best) == k and -best[-1][0] > self.falling[at - 1].sum():
                break
            left = at < end
            at, end, step = at[left], end[left], 2 * step
        return best


def best_documents(found: DataFrame, queries: list[np.ndarray], weights: np.ndarray, n_docs: int, n_terms: int,
                   k: int) -> DataFrame:
    """(query, id, score) of the best documents of each partition of postings."""
    useful = [q[weights[q] > 0] for q in queries]

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[list[pa.RecordBatch]]:
        held, size = [], 0
        for batch in batches:
            places = len(batch.column("terms").flatten())
            if held and size + places > BLOCK_PLACES:
                yield held
                held, size = [], 0
            held.append(batch)
            size += places
        if held:
            yield held

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: list[list[tuple]] = [[] for _ in useful]
        for block in blocks(batches):
            rows = pa.Table.from_batches(block).combine_chunks()
            lists = ImpactLists(
                rows["id"].to_pylist(), rows["n_terms"].to_numpy(), pc.list_value_length(rows["terms"]).to_numpy(),
                pc.list_flatten(rows["terms"]).to_numpy(),
                pc.list_flatten(rows["counts"]).to_numpy().astype(np.int64), weights, n_docs, n_terms)
            best = [lists.search(terms, k, own) for terms, own in zip(useful, best)]
        ranked = [(i, doc, -score) for i, own in enumerate(best) for score, doc in own]
        if ranked:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*ranked)], names=["query", "id", "score"])

    return found.mapInArrow(run, f"query long, id {found.schema['id'].dataType.simpleString()}, score long")


def ranked_search(queries: DataFrame, docs: DataFrame, query_id: str = "item_id", doc_id: str = "doc_id",
                  text: str = "text", k: int = 10) -> DataFrame:
    """(query_id, rank, doc_id, score) of the k documents of highest score for each query.

    A term that df of N documents hold weighs w = floor(1000 * ln((2 N + 2) / (2 df + 1))).
    A document of n terms, where the mean is L / N, has m = 10 + (90 n N) div L, and
    scores w * ((10**9 tf) div (1000 tf + 8 m)) for each term of the query that it
    holds tf times. Documents without a score above 0 are left out, and equal scores
    rank by ascending id. Null and empty texts have no terms. Queries that share an
    id are one query. Documents without an id can't be named and take no part;
    rows that repeat an id are documents of their own. Other columns are ignored.
    If either table is empty, so is the result. Terms are told apart by 64-bit hashes.
    """
    asked = saved(search_terms(queries, query_id, text))
    total = asked.agg(F.sum(F.size("terms"))).first()[0] or 0
    passes = -(-total // TERMS_PER_PASS) or 1
    named = docs.where(F.col(doc_id).isNotNull()).select(F.col(doc_id).alias("id"), F.col(text).alias("text"))
    found = [search_pass(asked.where(F.pmod(F.xxhash64("id"), F.lit(passes)) == i), named, k) for i in range(passes)]
    order = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "id")
    return reduce(DataFrame.unionByName, found).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k) \
        .select(F.col("query_id").alias(query_id), "rank", F.col("id").alias(doc_id), "score")


def search_pass(asked: DataFrame, docs: DataFrame, k: int) -> DataFrame:
    """(query_id, id, score) of candidates for the queries of one pass, whose terms fit into memory."""
    rows = asked.collect()
    known = np.unique(np.array([t for r in rows for t in r["terms"]], np.int64).view(np.uint64))
    found = saved(postings(docs, known))
    n_docs, n_terms = found.agg(F.count_if(F.col("n_terms") > 0), F.coalesce(F.sum("n_terms"), F.lit(0))).first()
    df = dict(found.select(F.explode("terms").alias("term")).groupBy("term").count().collect())
    weights = np.zeros(len(known), np.int64)
    for term, count in df.items():
        weights[term] = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * count + 1)))
    queries = [np.searchsorted(known, np.array(r["terms"], np.int64).view(np.uint64)) for r in rows]
    numbered = asked.sparkSession.createDataFrame([(i, r["id"]) for i, r in enumerate(rows)],
                                                  f"query long, query_id {asked.schema['id'].dataType.simpleString()}")
    return best_documents(found, queries, weights, n_docs, max(1, n_terms), k).join(F.broadcast(numbered), "query") \
        .select("query_id", "id", "score")
