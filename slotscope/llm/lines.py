"""Quality rules that clean documents line by line before judging them.

Lines made of symbols, shouting, menus or legal boilerplate are removed.
A document is rejected if too little of it is left, if it is too short or if
most of its words belong to repeated phrases.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from slotscope.llm import words as W

#: Phrases that mark a line as site or licence boilerplate, in any case.
BOILERPLATE = [
    "all rights reserved", "cookie policy", "cookie settings", "accept cookies", "privacy policy",
    "terms of use", "terms of service", "enable javascript", "subscribe to our newsletter",
    "click here to", "licensed under the", "released under the", "is licensed under",
]
SYMBOLS = b"#*$%&|<>"
SENTENCE_ENDS = ".!?:;,\"')]}»”’…。！？".encode()
REPORT = T.StructType([
    T.StructField("n_words", T.LongType()), T.StructField("word_chars", T.LongType()),
    T.StructField("n_symbols", T.LongType()), T.StructField("n_dup_lines", T.LongType()),
    T.StructField("n_repeat_words", T.LongType()), T.StructField("base_failed", T.BooleanType()),
    T.StructField("n_lines", T.LongType()), T.StructField("n_removed_lines", T.LongType()),
    T.StructField("removed_chars", T.LongType()), T.StructField("kept", T.BooleanType())])


@dataclass(frozen=True)
class LineRules:
    """Limits of the rules.

    A line goes if it has more than ``max_symbols`` symbols (``#*$%&|<>``) or
    ``max_exclamations`` exclamation marks a word, if at least ``max_capitals``
    of its unaccented letters are capitals (lines of four words or more), if it
    has at most ``menu_words`` words and no closing punctuation, or if it holds
    boilerplate and at most ``notice_words`` words for each phrase; longer lines
    only mention it. A document goes if it has fewer than ``min_words`` words, if
    over ``max_repeated`` of them lie in repeated three-word windows, or if
    the removed lines held over ``max_loss`` of its characters in words.
    """

    min_words: int = 50
    max_repeated: float = 0.5
    max_symbols: float = 0.3
    max_exclamations: float = 0.5
    max_capitals: float = 0.8
    menu_words: int = 3
    notice_words: int = 40
    max_loss: float = 0.5


def table_of(characters: bytes) -> np.ndarray:
    found = np.zeros(256, bool)
    found[list(characters)] = True
    return found


IS_SYMBOL, IS_END = table_of(SYMBOLS), table_of(SENTENCE_ENDS)
IS_CAPITAL, IS_SMALL = table_of(bytes(range(65, 91))), table_of(bytes(range(97, 123)))


def judge(text: pa.Array, rules: LineRules) -> tuple[dict[str, np.ndarray], np.ndarray, np.ndarray]:
    """Figures of each text, and first byte and verdict (True: removed) of its lines."""
    data, offsets = W.text_bytes(text)
    words, word_at, first_word = W.word_hashes(data, offsets)
    lines, line_at, first_line = W.line_hashes(data, offsets)
    n_words = np.diff(first_word)
    in_word = ~W.WHITE[data]
    chars = in_word & ((data & 0xC0) != 0x80)
    bounds = np.append(line_at, len(data))
    line_words = np.diff(np.searchsorted(word_at, bounds))

    def of_lines(marks: np.ndarray) -> np.ndarray:
        return np.add.reduceat(marks, line_at, dtype=np.int64) if len(line_at) else np.zeros(0, np.int64)

    windows = W.window_hashes(words, 3)
    start = np.minimum(first_word[:-1], len(windows))
    stop = np.clip(first_word[1:] - 2, start, len(windows))
    inside = np.zeros(len(windows) + 1, np.int64)
    np.add.at(inside, start, 1)
    np.add.at(inside, stop, -1)
    inside = np.cumsum(inside[:-1]) > 0
    _, shared = W.repeats(windows[inside], np.concatenate([[0], np.cumsum(stop - start)]))
    covered = np.zeros(len(words), bool)
    at = np.flatnonzero(inside)[shared]
    for k in range(3):
        covered[at + k] = True
    filled = line_words > 0
    again, _ = W.repeats(lines, first_line)

    capitals, small = of_lines(IS_CAPITAL[data]), of_lines(IS_SMALL[data])
    last_word_end = np.maximum.reduceat(np.where(in_word, np.arange(len(data)), 0), line_at) \
        if len(line_at) else np.zeros(0, np.int64)
    removed = (of_lines(IS_SYMBOL[data]) > rules.max_symbols * line_words) \
        | (of_lines(data == ord("!")) > rules.max_exclamations * np.maximum(line_words, 2)) \
        | ((line_words >= 4) & (capitals >= rules.max_capitals * (capitals + small)) & (capitals > 0)) \
        | ((line_words <= rules.menu_words) & ~IS_END[data[last_word_end]])
    phrases = boilerplate(text, offsets, line_at)
    removed |= (phrases > 0) & (line_words <= rules.notice_words * phrases)
    removed &= filled
    line_chars = of_lines(chars)
    word_chars = W.per_row(line_chars, first_line)
    lost = W.per_row(line_chars * removed, first_line)
    repeated = W.per_row(covered, first_word)
    failed = (n_words < rules.min_words) | (repeated > rules.max_repeated * n_words)
    figures = {
        "n_words": n_words, "word_chars": word_chars,
        "n_symbols": W.per_row(of_lines(IS_SYMBOL[data]), first_line),
        "n_dup_lines": W.per_row(again & filled, first_line), "n_repeat_words": repeated,
        "base_failed": failed, "n_lines": W.per_row(filled, first_line),
        "n_removed_lines": W.per_row(removed, first_line), "removed_chars": lost,
        "kept": ~failed & (lost <= rules.max_loss * word_chars)}
    return figures, line_at, removed


def boilerplate(text: pa.Array, offsets: np.ndarray, line_at: np.ndarray) -> np.ndarray:
    """How many boilerplate phrases each line holds."""
    found = np.zeros(len(line_at), np.int64)
    hits = pc.fill_null(pc.match_substring_regex(text, "|".join(BOILERPLATE), ignore_case=True), False)
    for row in np.flatnonzero(hits.to_numpy(zero_copy_only=False)):
        raw = text[int(row)].as_py().encode().lower()
        for phrase in BOILERPLATE:
            at = raw.find(phrase.encode())
            while at >= 0:
                found[np.searchsorted(line_at, offsets[row] + at, "right") - 1] += 1
                at = raw.find(phrase.encode(), at + 1)
    return found


def cleaned(text: pa.Array, line_at: np.ndarray, removed: np.ndarray) -> pa.Array:
    """The texts without their removed lines; texts that lose no line stay as they are."""
    _, offsets = W.text_bytes(text)
    first = np.searchsorted(line_at, offsets)
    touched = np.flatnonzero(W.per_row(removed, first))
    if not len(touched):
        return text
    values = text.to_pylist()
    for row in touched:
        raw, at = values[row].encode(), line_at[first[row]:first[row + 1]] - offsets[row]
        ends = np.append(at[1:], len(raw))
        kept = ~removed[first[row]:first[row + 1]]
        values[row] = b"".join(raw[a:b] for a, b in zip(at[kept], ends[kept])).decode().rstrip("\n")
    return pa.array(values, text.type)


def clean_lines(docs: DataFrame, text: str = "text", report: str = "quality",
                rules: LineRules = LineRules()) -> DataFrame:
    """Remove failing lines from ``text`` and add the struct ``report`` to each row.

    Every row stays, with all its columns; ``report.kept`` says whether the
    document passes. Null texts count as empty, have no words and fail; they
    stay null. A column that is already named ``report`` is replaced. Repeated
    rows are judged alike. Phrases and lines are compared by 64-bit hashes
    within one document.
    """
    docs = docs.drop(report)
    schema = T.StructType([*docs.schema.fields, T.StructField(report, REPORT)])
    place = docs.columns.index(text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in W.text_slices(batches, text):
            column = batch.column(place)
            figures, line_at, removed = judge(column, rules)
            columns = batch.columns
            columns[place] = cleaned(column, line_at, removed)
            columns.append(pa.StructArray.from_arrays(
                [pa.array(figures[f.name]) for f in REPORT], names=REPORT.names))
            yield pa.RecordBatch.from_arrays(columns, names=[*batch.schema.names, report])

    return docs.mapInArrow(run, schema)
