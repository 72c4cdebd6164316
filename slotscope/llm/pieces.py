"""SentencePiece encoding that splits giant documents over tasks, and decoding.

No piece of a usual vocabulary holds a space behind another character, so
texts are encoded in units that begin with spaces, and each distinct unit only
once. Giant documents are cut into chunks. A cut lies before a unit or, where
a unit is itself giant, anywhere; its states are then all pieces that may lie
across it. Each chunk gives a matrix with 0 where the pieces at its two ends can
belong to one encoding and minus infinity elsewhere. Max-plus products of the
matrices settle the piece at every cut, and each chunk is encoded by itself.

A sequence of byte-pair pieces is the encoding of its text exactly if each two
neighbours are the encoding of theirs: no merge then crosses from one piece into
the next. That makes the matrices exact.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from sentencepiece import SentencePieceProcessor

from slotscope.llm.words import BLOCK, text_slices

UNIT = re.compile(" +[^ ]*")
#: Distinct units that a worker remembers, none of over UNIT_CHARS characters.
CACHE_UNITS, UNIT_CHARS = 100_000, 40
#: Ids that a worker decodes at a time, since each takes about 40 bytes as a Python number.
DECODED_IDS = 200_000
NEVER = -np.inf
CHUNK = pa.schema([("key", pa.string()), ("no", pa.int32()), ("text", pa.string()), ("lo", pa.int32()),
                   ("hi", pa.int32())])
TRANSFER = pa.schema([("key", pa.string()), ("no", pa.int32()), ("matrix", pa.list_(pa.list_(pa.float64()))),
                      ("begins", pa.list_(pa.int32())), ("ends", pa.list_(pa.int32()))])


class Encoder:
    """Ids of texts and of parts of texts, by a byte-pair model."""

    def __init__(self, model: bytes):
        self.model = SentencePieceProcessor(model_proto=model)
        pieces = [self.model.id_to_piece(i).replace("▁", " ") for i in range(self.model.get_piece_size())]
        if any(" " in p.lstrip(" ") for p in pieces):
            raise ValueError("the vocabulary has pieces that go over a space")
        self.known, self.longest = set(pieces), max(map(len, pieces))
        self.lead = len(self.model.encode("\n"))
        self.units = self._no_units()
        self.keeps = lru_cache(CACHE_UNITS)(self._keeps)
        self.is_piece = lru_cache(CACHE_UNITS)(self._is_piece)

    def _no_units(self) -> dict[str, bytes]:
        """Only a last lone space, which the model can't be given as a text of its own."""
        return {" ": np.array(self.inside(" "), np.int32).tobytes()}

    def encode(self, texts: list[str]) -> list[bytes]:
        """32-bit ids of each text, as packed bytes."""
        split = [UNIT.findall(" " + text) if text else [] for text in texts]
        wanted = {unit for units in split for unit in units}
        if len(self.units) + len(wanted) > CACHE_UNITS:
            self.units = self._no_units()
        new = [unit for unit in wanted if unit not in self.units]
        for unit, ids in zip(new, self.model.encode([unit[1:] for unit in new], num_threads=1)):
            self.units[unit] = np.array(ids, np.int32).tobytes()
        packed = [b"".join(map(self.units.__getitem__, units)) for units in split]
        for unit in new:
            if len(unit) > UNIT_CHARS:
                del self.units[unit]
        return packed

    def gives_back(self, packed: bytes, text: str) -> bool:
        """Whether the ids of a text decode to it."""
        return self.model.decode(np.frombuffer(packed, np.int32).tolist()) == text

    def inside(self, text: str) -> list[int]:
        """Ids of a part of a text, which has no space put before it."""
        return self.model.encode("\n" + text)[self.lead:] if text else []

    def _keeps(self, left: str, right: str) -> bool:
        """Whether two pieces stay apart when encoded together."""
        return self.inside(left + right) == self.inside(left) + self.inside(right)

    def _is_piece(self, text: str) -> bool:
        return len(text) == 1 or text in self.known and len(self.inside(text)) == 1

    def part(self, text: str) -> bytes:
        """Packed ids of a part of a text that begins and ends between pieces."""
        head = text.partition(" ")[0]
        return np.array(self.inside(head), np.int32).tobytes() + b"".join(self.encode([text[len(head) + 1:]])
                                                                          if len(head) < len(text) else [])

    def states(self, text: str, cut: int) -> list[tuple[int, int]]:
        """(start, end) of the pieces that may cover a cut or end at it; one empty one if none can cover it."""
        if cut in (0, len(text)) or text[cut - 1] != text[cut] == " ":
            return [(cut, cut)]
        return [(s, e) for s in range(max(0, cut - self.longest), cut)
                for e in range(cut, min(len(text), s + self.longest) + 1) if self.is_piece(text[s:e])]

    def transfer(self, text: str, entries: list[tuple[int, int]], exits: list[tuple[int, int]]) -> np.ndarray:
        """Max-plus matrix from the pieces at a chunk's start to those at its end.

        Goes through the text once for all entries: for each piece that can follow
        from some of them, a bit mask tells which.
        """
        if len(entries) == len(exits) == 1 and entries[0][0] == entries[0][1] and exits[0][0] == exits[0][1]:
            return np.zeros((1, 1))
        reached: dict[int, dict[int, int]] = {}
        for i, (start, end) in enumerate(entries):
            reached.setdefault(end, {})[start] = 1 << i
        for end in range(min(e for _, e in entries) + 1, max(e for _, e in exits) + 1):
            for start in range(max(0, end - self.longest), end):
                if start in reached and self.is_piece(text[start:end]):
                    mask = 0
                    for before, of in reached[start].items():
                        if before == start or self.keeps(text[before:start], text[start:end]):
                            mask |= of
                    if mask:
                        own = reached.setdefault(end, {})
                        own[start] = own.get(start, 0) | mask
        result = np.full((len(entries), len(exits)), NEVER)
        for j, (start, end) in enumerate(exits):
            at = reached.get(end, {})
            for mask in at.values() if start == end else [at.get(start, 0)]:
                result[[i for i in range(len(entries)) if mask >> i & 1], j] = 0
        return result


def max_plus(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Best sum over the states between two matrices."""
    return (a[:, :, None] + b[None, :, :]).max(axis=1)


def cuts(text: str, size: int) -> list[int]:
    """Places to cut a text that begins with a space: before spaces if there is one in reach."""
    found, at = [0], size
    while at < len(text):
        place = at
        while place > found[-1] and not (text[place] == " " and text[place - 1] != " "):
            place -= 1
        found.append(place if place > found[-1] else at)
        at = found[-1] + size
    return [*found, len(text)]


def settle(matrices: list[np.ndarray]) -> list[int]:
    """Index of the best state at every cut, from the first to the last."""
    scores = [np.zeros((1, 1))]
    for matrix in matrices:
        scores.append(max_plus(scores[-1], matrix))
    best = [0]
    for score, matrix in zip(scores[-2::-1], matrices[::-1]):
        best.append(int(np.argmax(score[0] + matrix[:, best[-1]])))
    return best[::-1]


@lru_cache(1)
def encoder(model: bytes) -> Encoder:
    """The worker's encoder, kept from one task to the next."""
    return Encoder(model)


@lru_cache(1)
def decoder(model: bytes) -> SentencePieceProcessor:
    """The worker's plain model, which takes less memory than an encoder."""
    return SentencePieceProcessor(model_proto=model)


def packed_lists(ids: list[bytes]) -> pa.Array:
    ends = np.concatenate([[0], np.cumsum([len(x) // 4 for x in ids], dtype=np.int64)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(ids), np.int32)))


def encode(docs: DataFrame, model_file: str, text: str = "text", ids: str = "ids",
           restored: str | None = None, chunk_chars: int = 1 << 16) -> DataFrame:
    """``docs`` with the column ``ids``, the piece ids of ``text`` in a byte-pair model.

    The ids are those that the sentencepiece library gives for the whole text.
    Null texts have null ids and empty ones an empty list. Texts of over
    ``chunk_chars`` characters are encoded in chunks by many tasks, equal ones
    once. ``restored`` names a column to add that tells whether the ids decode to
    the text. All rows, repeated ones too, and all columns stay; columns already
    named like the new ones are replaced. An empty table gives an empty result.
    """
    with open(model_file, "rb") as file:
        model = file.read()
    flags = [restored] if restored else []
    docs = docs.drop(ids, *flags)
    names, place = [*docs.columns, ids, *flags], docs.columns.index(text)
    schema = T.StructType([*docs.schema.fields, T.StructField(ids, T.ArrayType(T.IntegerType())),
                           *[T.StructField(flag, T.BooleanType()) for flag in flags]])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, text, BLOCK):
            values, known = batch.column(place), encoder(model)
            texts = [x or "" for x in values.to_pylist()]
            packed = known.encode(texts)
            lists, same = packed_lists(packed), []
            if restored:
                same = [pa.array(map(known.gives_back, packed, texts), pa.bool_())]
            if values.null_count:
                lists = lists.take(pa.array([i if v else None for i, v in enumerate(values.is_valid().to_pylist())],
                                            pa.int64()))
            yield pa.RecordBatch.from_arrays([*batch.columns, lists, *same], names=names)

    giant = F.coalesce(F.length(text) > chunk_chars, F.lit(False))
    key = F.sha2(F.col(text), 256)
    long_ids = encode_giants(docs.where(giant).select(key.alias("key"), F.col(text).alias("text"))
                             .dropDuplicates(["key"]), model, chunk_chars)
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns])
    long_docs = docs.where(giant).select(row.alias("row"), key.alias("key")).join(long_ids, "key")
    again = [decode(F.col("ids"), model_file).eqNullSafe(F.col("row")[text]).alias(restored)] if restored else []
    long_docs = long_docs.select("row.*", F.col("ids").alias(ids), *again)
    return docs.where(~giant).mapInArrow(run, schema).unionByName(long_docs)


def encode_giants(texts: DataFrame, model: bytes, chunk_chars: int) -> DataFrame:
    """(key, ids) of each (key, text), by chunks."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        margin = encoder(model).longest
        for batch in batches:
            for key, text in zip(*(batch.column(c) for c in ("key", "text"))):
                whole = " " + text.as_py()
                places = cuts(whole, chunk_chars)
                for no, (lo, hi) in enumerate(zip(places, places[1:])):
                    first = max(0, lo - margin)
                    yield pa.RecordBatch.from_pylist([{
                        "key": key.as_py(), "no": no, "text": whole[first:hi + margin], "lo": lo - first,
                        "hi": hi - first}], CHUNK)

    def transfers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = encoder(model)
        for batch in batches:
            for c in batch.to_pylist():
                entries, exits = known.states(c["text"], c["lo"]), known.states(c["text"], c["hi"])
                yield pa.RecordBatch.from_pylist([{
                    "key": c["key"], "no": c["no"], "matrix": known.transfer(c["text"], entries, exits).tolist(),
                    "begins": [e for _, e in entries], "ends": [e for _, e in exits]}], TRANSFER)

    def choose(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("no")
        best = settle([np.array([list(line) for line in matrix]) for matrix in rows["matrix"]])
        return pd.DataFrame({"key": rows["key"], "no": rows["no"],
                             "begin": [b[i] for b, i in zip(rows["begins"], best)],
                             "end": [e[i] for e, i in zip(rows["ends"], best[1:])]})

    def trace(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [encoder(model).part(c["text"][c["begin"]:c["end"]])
                     for c in batch.select(["text", "begin", "end"]).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("key"), batch.column("no"), packed_lists(parts)],
                                             names=["key", "no", "ids"])

    chunks = texts.mapInArrow(cut, "key string, no int, text string, lo int, hi int")
    chosen = chunks.repartition("key", "no").mapInArrow(
        transfers, "key string, no int, matrix array<array<double>>, begins array<int>, ends array<int>") \
        .groupBy("key").applyInPandas(choose, "key string, no int, begin int, end int")
    parts = chunks.join(chosen, ["key", "no"]).mapInArrow(trace, "key string, no int, ids array<int>")
    return parts.groupBy("key").agg(F.flatten(F.transform(
        F.array_sort(F.collect_list(F.struct("no", "ids"))), lambda part: part["ids"])).alias("ids"))


def decode(ids: Column, model_file: str) -> Column:
    """Text of a column of piece ids; null stays null."""
    with open(model_file, "rb") as file:
        model = file.read()

    @F.pandas_udf("string")
    def text(lists: pd.Series) -> pd.Series:
        known = np.flatnonzero(lists.notna())
        result = np.full(len(lists), None, object)
        ends = np.cumsum([len(lists.iat[i]) for i in known], dtype=np.int64)
        for part in np.split(known, np.flatnonzero(np.diff(ends // DECODED_IDS)) + 1):
            result[part] = decoder(model).decode([lists.iat[i].tolist() for i in part], num_threads=1)
        return pd.Series(result)

    return text(ids)
