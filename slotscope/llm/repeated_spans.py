"""Removal of text spans that repeat across or within documents.

A text is cut into sentences. Every run of consecutive sentences that just
reaches a minimum number of words is hashed, once from each sentence onwards
and once from each sentence backwards. Runs that occur more than once keep
their first occurrence; the sentences of all others are removed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from slotscope.llm import words as W
from slotscope.session import saved

CLOSING = np.zeros(256, bool)
CLOSING[list(b".!?")] = True


def sentence_starts(data: np.ndarray, word_at: np.ndarray, first: np.ndarray, pasted: bool) -> np.ndarray:
    """Indices of the words that begin a sentence, and the number of words at the end.

    A sentence begins with a row or line and behind a word that ends in a full
    stop, exclamation or question mark. With ``pasted`` it also begins with a
    capital letter (A to Z and the accented Latin ones), so that a passage pasted
    into the middle of a sentence has a start of its own.
    """
    n = len(word_at)
    begins = np.zeros(n + 1, bool)
    if n:
        lead = data[word_at]
        follow = data[np.minimum(word_at + 1, len(data) - 1)]
        begins[:n] = pasted & (((lead >= 65) & (lead <= 90)) | ((lead == 0xC3) & (follow >= 0x80) & (follow <= 0x9E)))
        inside = ~W.WHITE[data]
        ends = np.flatnonzero(inside & np.append(~inside[1:], True))
        last = ends[np.minimum(np.searchsorted(ends, word_at), len(ends) - 1)]
        lines = np.cumsum(data == 10, dtype=np.int32)
        begins[1:n] |= CLOSING[data[last[:-1]]] | (lines[word_at[1:]] != lines[word_at[:-1]])
    begins[first] = True
    begins[n] = True
    return np.flatnonzero(begins)


def runs(data: np.ndarray, offsets: np.ndarray, min_words: int, pasted: bool) -> tuple[np.ndarray, ...]:
    """Hash, row, first word and end word of every run; also each row's first word and word starts."""
    words, word_at, first = W.word_hashes(data, offsets, lower=True)
    starts = sentence_starts(data, word_at, first, pasted)
    row = np.searchsorted(first, starts[:-1], "right") - 1
    after = starts[np.minimum(np.searchsorted(starts, starts[:-1] + min_words), len(starts) - 1)]
    fits = (after >= starts[:-1] + min_words) & (after <= first[row + 1])
    begin, end = starts[:-1][fits], after[fits]
    stops = starts[1:]
    before = np.searchsorted(starts, stops - min_words, "right") - 1
    back = starts[np.maximum(before, 0)]
    fits = (before >= 0) & (back >= first[row])
    back, stops = back[fits], stops[fits]
    begin, end = np.append(begin, back), np.append(end, stops)
    unique = np.unique(begin * (len(words) + 1) + end)
    begin, end = unique // (len(words) + 1), unique % (len(words) + 1)
    return W.span_hashes(words, begin, end), np.searchsorted(first, begin, "right") - 1, begin, end, first, word_at


def sentence_runs(docs: DataFrame, min_words: int, pasted: bool) -> DataFrame:
    """(hash, id, start, stop) of each run of (id, text), with words counted from the text's first."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in W.text_slices(batches, "text"):
            hashes, row, begin, end, first, _ = runs(*W.text_bytes(batch.column("text")), min_words, pasted)
            yield pa.RecordBatch.from_arrays(
                [pa.array(hashes.view(np.int64)), batch.column("id").take(pa.array(row)),
                 pa.array((begin - first[row]).astype(np.int32)), pa.array((end - first[row]).astype(np.int32))],
                names=["hash", "id", "start", "stop"])

    kind = docs.schema["id"].dataType.simpleString()
    return docs.mapInArrow(run, f"hash long, id {kind}, start int, stop int")


def without_spans(raw: bytes, spans: list[dict], min_words: int, pasted: bool) -> tuple[str, int]:
    """The text without the words of its spans, and how many those are.

    Spans whose hash isn't found at their place belong to another row of the
    same id and don't count.
    """
    data = np.frombuffer(raw, np.uint8)
    hashes, _, begin, end, _, word_at = runs(data, np.array([0, len(data)]), min_words, pasted)
    own = {(int(b), int(e), int(h)) for b, e, h in zip(begin, end, hashes.view(np.int64))}
    gone = np.zeros(len(word_at) + 1, np.int64)
    for s in spans:
        if (s["start"], s["stop"], s["hash"]) in own:
            gone[s["start"]] += 1
            gone[s["stop"]] -= 1
    gone = np.cumsum(gone[:-1]) > 0
    edges = np.flatnonzero(np.diff(np.concatenate([[True], ~gone, [True]]).astype(np.int8)))
    places, parts, at = np.append(word_at, len(raw)), [], 0
    for lo, hi in zip(edges[::2], edges[1::2]):
        parts.append(raw[at:places[lo]])
        at = places[hi]
    return b"".join([*parts, raw[at:]]).decode(), int(gone.sum())


def remove_repeats(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                   min_words: int = 20, count: str = "removed_words", pasted: bool = True) -> DataFrame:
    """``docs`` with every non-first repeated span removed from ``text``.

    Of equal runs of sentences, of ``min_words`` words or more, the one in the
    smallest document id stays, there the earliest. Words are compared without
    regard to A-Z case and spacing. The new column ``count`` tells how many
    words a text lost; one of that name in ``docs`` is replaced. All rows and
    other columns stay. Null texts stay null. Rows with a null id are neither
    compared nor changed. Equal rows of one id count as one document. An empty
    table gives an empty result.

    With ``pasted``, a passage may begin with a capital letter in the middle of a
    sentence, and what the document has before it stays there. Without it, only
    whole sentences go, and passages pasted into a sentence lose less.
    """
    docs = docs.drop(count)
    found = sentence_runs(docs.where(F.col(doc_id).isNotNull()).select(
        F.col(doc_id).alias("id"), F.col(text).alias("text")), min_words, pasted)
    # Saved, so that the join shuffles both sides anew and can split the runs of a very common hash.
    repeated = saved(found.groupBy("hash").agg(
        F.min(F.struct("id", "start")).alias("first"), F.max(F.struct("id", "start")).alias("last")
    ).where("first != last").select("hash", "first"))
    spans = found.join(repeated, "hash").where(F.struct("id", "start") != F.col("first")) \
        .groupBy(F.col("id").alias("_span_id")) \
        .agg(F.collect_set(F.struct("hash", "start", "stop")).alias("_spans"))
    joined = docs.join(spans, F.col(doc_id) == F.col("_span_id"), "left").select(*docs.columns, "_spans")
    names, place = [*docs.columns, count], docs.columns.index(text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans, values = batch.column("_spans"), batch.column(place)
            lost = np.zeros(batch.num_rows, np.int64)
            hit = np.flatnonzero(spans.is_valid().to_numpy(zero_copy_only=False))
            if len(hit):
                changed = values.to_pylist()
                for r in hit.tolist():
                    changed[r], lost[r] = without_spans((changed[r] or "").encode(), spans[r].as_py(), min_words, pasted)
                values = pa.array(changed, values.type)
            columns = batch.columns[:-1]
            columns[place] = values
            yield pa.RecordBatch.from_arrays([*columns, pa.array(lost)], names=names)

    return joined.mapInArrow(run, T.StructType([*docs.schema.fields, T.StructField(count, T.LongType())]))
