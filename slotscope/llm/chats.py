"""Formatting of conversations for training, and reading them back.

A template marks the turns. Texts can't be taken for marks: a backslash stands
before every backslash and in place of a mark's first character.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotscope.llm.templates import compile_template

MARKS = ("<turn>", "<text>", "</turn>")
TEMPLATE = ("{% for turn in turns %}<turn>{{ turn.role | escape }}<text>"
            "{% if turn.role == 'assistant' %}{% generation %}{{ turn.text | escape }}{% endgeneration %}"
            "{% else %}{{ turn.text | escape }}{% endif %}</turn>{% endfor %}")
PART_CHARS = 1 << 20
_MARK = re.compile("|".join(map(re.escape, MARKS)))
_ESCAPED = re.compile(r"\\(\\|" + "|".join(re.escape(m[1:]) for m in MARKS) + ")")
_TURN = re.compile("<turn>(.*?)<text>(.*?)</turn>", re.S)


def escape(text: str | None) -> str:
    return _MARK.sub(lambda m: "\\" + m[0][1:], (text or "").replace("\\", "\\\\"))


def unescape(text: str) -> str:
    return _ESCAPED.sub(lambda m: "\\" if m[1] == "\\" else "<" + m[1], text)


def format_chats(rows: DataFrame, template: str = TEMPLATE) -> DataFrame:
    """Conversations of (conv_id, turn, role, text) as text: (conv_id, part, text, learn).

    Turns are in the order of ``turn``, nulls first, ties by role and text; repeated
    rows are turns of their own. Null roles and texts are empty. Conversations of
    over PART_CHARS characters take several parts, so none is ever held whole.
    ``learn`` has the spans (start, stop) of a part's text that are to be learnt.
    The parts of a conversation follow one another within a partition. Other
    columns are ignored. The template sees ``turns`` and the filter ``escape``.
    """
    ordered = rows.select("conv_id", "turn", "role", "text").repartition("conv_id").sortWithinPartitions(
        "conv_id", "turn", "role", "text")
    kind = rows.schema["conv_id"].dataType.simpleString()

    def turns(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            yield from zip(*(batch.column(c).to_pylist() for c in ("conv_id", "role", "text")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        render, out, held = compile_template(template, {"escape": escape}), [], 0
        for conv, own in groupby(turns(batches), key=lambda row: row[0]):
            part, texts, learn, size = 0, [], [], 0
            for text, marked in render(turns=({"role": role or "", "text": text or ""} for _, role, text in own)):
                if size > PART_CHARS:
                    yield pack([*out, (conv, part, "".join(texts), learn)])
                    out, held, part, texts, learn, size = [], 0, part + 1, [], [], 0
                if marked:
                    learn.append({"start": size, "stop": size + len(text)})
                texts.append(text)
                size += len(text)
            out.append((conv, part, "".join(texts), learn))
            held += size
            if held > PART_CHARS:
                yield pack(out)
                out, held = [], 0
        if out:
            yield pack(out)

    id_type = {"bigint": pa.int64(), "int": pa.int32(), "string": pa.string()}[kind]
    schema = pa.schema([("conv_id", id_type), ("part", pa.int32()), ("text", pa.string()),
                        ("learn", pa.list_(pa.struct([("start", pa.int32()), ("stop", pa.int32())])))])

    def pack(parts: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*parts), schema)], schema=schema)

    return ordered.mapInArrow(run, f"conv_id {kind}, part int, text string, learn array<struct<start:int,stop:int>>")


def summarise_chats(chats: DataFrame) -> DataFrame:
    """Counts and digests of what formatted conversations say, one row for each.

    Takes the result of ``format_chats`` with the default template. The turns are
    read back from the text; ``loss_`` columns are about the spans to be learnt.
    """
    kind = chats.schema["conv_id"].dataType.simpleString()

    def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            yield from batch.to_pylist()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = []
        for conv, own in groupby(parts(batches), key=lambda row: row["conv_id"]):
            said, learnt, count, loss, chars, rest = hashlib.sha256(), hashlib.sha256(), 0, 0, 0, ""
            for part in own:
                chars += len(part["text"])
                for span in part["learn"]:
                    text = unescape(part["text"][span["start"]:span["stop"]])
                    loss += len(text)
                    learnt.update(text.encode())
                rest, at = rest + part["text"], 0
                for turn in _TURN.finditer(rest):
                    said.update(f"{unescape(turn[1])}\n{unescape(turn[2])}\n".encode())
                    count, at = count + 1, turn.end()
                rest = rest[at:]
            if rest:
                raise ValueError(f"conversation {conv} has text outside of turns")
            rows.append((conv, count, said.hexdigest(), loss, learnt.hexdigest(), chars))
            if len(rows) == 10_000:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], names=names)
                rows = []
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], names=names)

    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    return chats.mapInArrow(run, f"conv_id {kind}, n_turns long, turns_sha256 string, loss_chars long, "
                                 "loss_sha256 string, formatted_chars long")
