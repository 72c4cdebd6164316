"""Cheapest repair of the order of turns in conversations, in parallel over chunks.

A conversation should be an optional system turn and then pairs of user and
assistant. Turns may be kept, given another role, deleted or added, each at a
price. The cheapest edits are those of a shortest path through the turns, found
from the end: a vector holds the cost from here on for each state.

Long conversations are cut into chunks that all start at once, each as if the
conversation ended with it. A vector soon forgets where it came from, up to a
constant, which doesn't matter to the choice of edits. So each chunk is then
run again from the vector that the next chunk came to, only until it agrees with
the earlier run. That is repeated until no chunk has another vector to start from.
A last pass goes forward and takes the first in the alphabet of the edits that
are cheapest by those vectors.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache
from itertools import groupby

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from slotscope.session import saved

CHUNK_BITS = 12
DELETE, INSERT, REROLE, TRUNCATED = 2, 5, 1, 5
OK, BLANK, DUPLICATE, CUT = range(4)
WHITE = " \t\n\x0b\x0c\r"
#: State after a kept turn, by state (start, after system, after user, after assistant) and initial of its role.
KEPT = ({"s": 1, "u": 2}, {"u": 2}, {"a": 3}, {"u": 2})
#: State after a turn that was added or given the role that is due.
DUE = (2, 2, 3, 2)
INITIALS = "sua "
#: Codes of roles that may follow one another: system and user, user and assistant, assistant and user.
LEGAL = {(0, 1), (1, 2), (2, 1)}
#: Cost of ending in each state, and the turns added for it; I is a user turn, i an assistant one.
END, TAIL = (0, 2 * INSERT, INSERT, 0), ("", "Ii", "i", "")


@cache
def before(after: tuple[int, ...], code: int) -> tuple[int, ...]:
    """Cost of each state before a turn, given the costs after it."""
    costs = [min(cost for _, _, cost in own_edits(after, code, state)) for state in range(4)]
    for _ in range(2):
        costs = [min(cost, INSERT + costs[DUE[state]]) for state, cost in enumerate(costs)]
    return tuple(costs)


def own_edits(after: tuple[int, ...], code: int, state: int) -> list[tuple[str, int, int]]:
    """(edit, next state, cost to the end) of what can be done with a turn; r gives it the assistant's role."""
    initial, fault = INITIALS[code // 4], code % 4
    edits = [("D", state, DELETE + after[state])]
    if fault in (OK, CUT):
        price = TRUNCATED if fault == CUT else 0
        if initial in KEPT[state]:
            then = KEPT[state][initial]
            edits.append(("K", then, price + after[then]))
        edits.append(("r" if state == 2 else "R", DUE[state], price + REROLE + after[DUE[state]]))
    return edits


@cache
def cheapest(after: tuple[int, ...], code: int, state: int) -> tuple[str, int]:
    """The edits up to and with a turn that are cheapest and first in the alphabet, and the state then."""
    costs, done = before(after, code), ""
    while True:
        choices = [*own_edits(after, code, state), ("i" if state == 2 else "I", DUE[state], INSERT + costs[DUE[state]])]
        edit, then, _ = min((c for c in choices if c[2] == costs[state]), key=lambda c: c[0].upper())
        done, state = done + edit, then
        if edit not in "Ii":
            return done, state


def level(costs: tuple[int, ...]) -> tuple[int, ...]:
    """The vector without its constant."""
    least = min(costs)
    return tuple(c - least for c in costs)


def vectors(codes: bytes, end: tuple[int, ...]) -> list[tuple[int, ...]]:
    """The vector before each turn, and ``end``."""
    found = [end]
    for code in reversed(codes):
        found.append(level(before(found[-1], code)))
    return found[::-1]


def corrected(codes: bytes, old: tuple[int, ...], new: tuple[int, ...], entry: tuple[int, ...]) -> tuple[int, ...]:
    """The vector before the first turn if the end is ``new``, where ``old`` led to ``entry``."""
    for code in reversed(codes):
        if old == new:
            return entry
        old, new = level(before(old, code)), level(before(new, code))
    return new


def trace(codes: bytes, end: tuple[int, ...], state: int) -> tuple[list[str], int]:
    """The edits of each turn from ``state`` on, and the last state."""
    edits = []
    for code, after in zip(codes, vectors(codes, end)[1:]):
        done, state = cheapest(after, code, state)
        edits.append(done)
    return edits, state


def order_turns(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """All turns in order, (conv_id, turn, role, text, pos), and their codes in chunks, (conv_id, at, codes).

    ``pos`` numbers the turns of a conversation without gaps within a chunk,
    which begins at the number ``at``. A code tells a turn's fault and the
    initial of its role.
    """
    clean = rows.select("conv_id", "turn", *[F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")])
    keys = ["conv_id", "turn", "role", "start", "digest", "spread"]
    # Equal rows may change places, so a number spreads them over tasks.
    ordered = clean.withColumns({
        "start": F.left("text", F.lit(100)), "digest": F.md5(F.concat(F.length("role"), F.lit(":"), "role", "text")),
        "spread": F.monotonically_increasing_id()}).repartitionByRange(*keys).sortWithinPartitions(*keys)
    letter, last = F.left("role", F.lit(1)), F.right(F.rtrim("text", F.lit(WHITE)), F.lit(1))
    initial = F.when(letter == "s", 0).when(letter == "u", 1).when(letter == "a", 2).otherwise(3)
    placed = saved(ordered.select("conv_id", "turn", "role", "text", "digest", initial.alias("initial"),
                                  last.alias("last"), F.monotonically_increasing_id().alias("pos")))
    first = placed.groupBy("conv_id", "digest").agg(F.min("pos").alias("pos")).select("pos", F.lit(True).alias("first"))
    fault = F.when(F.col("last") == "", BLANK).when(F.col("first").isNull(), DUPLICATE) \
        .when(F.col("last").isin(".", "!", "?"), OK).otherwise(CUT)
    coded = placed.select("conv_id", "pos", "last", "initial").join(first, "pos", "left").select(
        "conv_id", "pos", (F.col("initial") * 4 + fault).alias("code"))
    chunks = coded.groupBy("conv_id", F.shiftright("pos", CHUNK_BITS).alias("chunk")).agg(
        F.min("pos").alias("at"), F.array_sort(F.collect_list(F.struct("pos", "code"))).alias("turns"))
    return placed.select("conv_id", "turn", "role", "text", "pos"), saved(
        chunks.select("conv_id", "at", F.col("turns.code").alias("codes")))


def over_chunks(chunks: DataFrame, work, result: str) -> DataFrame:
    """``work`` on the columns of each chunk, codes as bytes; gives (conv_id, at) and the fields of ``result``."""
    names = [name.split()[0] for name in result.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.drop_columns(["conv_id", "at"]).to_pylist()
            found = [work(**row | {"codes": bytes(row["codes"])}) for row in rows]
            yield pa.RecordBatch.from_arrays([batch.column("conv_id"), batch.column("at"), *(
                pa.array([f[i] for f in found], KINDS[name.split()[1]]) for i, name in enumerate(result.split(", ")))],
                names=["conv_id", "at", *names])

    kind = chunks.schema["conv_id"].dataType.simpleString()
    return chunks.mapInArrow(run, f"conv_id {kind}, at long, {result}")


KINDS = {"array<int>": pa.list_(pa.int32()), "array<string>": pa.list_(pa.string()), "int": pa.int32(),
         "long": pa.int64()}


def settled_ends(chunks: DataFrame) -> DataFrame:
    """(conv_id, at, end, alone, last) of each chunk, ``end`` being the vector that its last turn leads to."""
    order = Window.partitionBy("conv_id").orderBy("at")

    def start(codes: bytes) -> tuple:
        return END, vectors(codes, END)[0]

    def again(codes: bytes, end: list[int], next: list[int], entry: list[int]) -> tuple:
        return (corrected(codes, tuple(end), tuple(next), tuple(entry)),)

    known = saved(over_chunks(chunks.select("conv_id", "at", "codes"), start, "end array<int>, entry array<int>"))
    while True:
        known = known.withColumn("next", F.lead("entry").over(order))
        stale = known.where("next is not null and next != end")
        if stale.isEmpty():
            return known.select("conv_id", "at", "end", F.col("next").isNull().alias("last"),
                                (F.col("next").isNull() & F.lag("at").over(order).isNull()).alias("alone"))
        mended = over_chunks(chunks.join(stale.drop("conv_id"), "at").select("conv_id", "at", "codes", "end", "next", "entry"),
                             again, "mended array<int>").drop("conv_id")
        known = saved(known.join(mended, "at", "left").select(
            "conv_id", "at", F.coalesce("next", "end").alias("end"), F.coalesce("mended", "entry").alias("entry")))


def plan_repairs(chunks: DataFrame) -> DataFrame:
    """(conv_id, at, edits, cost, blank, duplicate, truncated, illegal, first, final) of each chunk.

    ``edits`` has the letters for each turn: D deletes, K keeps, R or r gives the
    role of user or assistant, and I or i adds such a turn. ``illegal`` counts
    neighbours in the chunk whose roles don't follow one another; ``first`` and
    ``final`` are the role codes at its ends.
    """
    ends = saved(settled_ends(chunks))
    ready = chunks.join(ends.drop("conv_id"), "at")

    def leads_to(codes: bytes, end: list[int]) -> tuple:
        return ([trace(codes, tuple(end), state)[1] for state in range(4)],)

    def follow(parts: pd.DataFrame) -> pd.DataFrame:
        parts, starts = parts.sort_values("at"), [0]
        for leads in parts["leads"]:
            starts.append(int(leads[starts[-1]]))
        return pd.DataFrame({"at": parts["at"], "state": starts[:-1]})

    def edit(codes: bytes, end: list[int], last: bool, state: int) -> tuple:
        edits, state = trace(codes, tuple(end), state)
        if last:
            edits[-1] += TAIL[state]
        faults, roles = bytes(c % 4 for c in codes), bytes(c // 4 for c in codes)
        letters = "".join(edits)
        cut_kept = sum(f == CUT and e.strip("Ii") != "D" for f, e in zip(faults, edits))
        cost = DELETE * letters.count("D") + REROLE * (letters.count("R") + letters.count("r")) \
            + INSERT * (letters.count("I") + letters.count("i")) + TRUNCATED * cut_kept
        illegal = sum(pair not in LEGAL for pair in zip(roles, roles[1:]))
        return edits, cost, *(faults.count(f) for f in (BLANK, DUPLICATE, CUT)), illegal, roles[0], roles[-1]

    led = over_chunks(ready.where("not alone").select("conv_id", "at", "codes", "end"), leads_to, "leads array<int>")
    states = led.groupBy("conv_id").applyInPandas(follow, "at long, state int")
    return over_chunks(
        ready.join(states, "at", "left").select("conv_id", "at", "codes", "end", "last", F.coalesce("state", F.lit(0)).alias("state")),
        edit, "edits array<string>, cost long, blank long, duplicate long, truncated long, illegal long, first int, final int")


def repair_turns(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The repaired turns of (conv_id, turn, role, text), and a report on each conversation.

    Turns are in the order of ``turn``, nulls first; ties are in that of role, the
    text's first 100 characters and its hash. Null roles and texts count as one space.
    Roles go by their first letter: s, u or a.

    A turn's fault is blank (nothing but white space), else duplicate (role and text
    seen earlier in the conversation), else truncated (no ., ! or ? at its end).
    Deleting costs 2 and is the only choice for blanks and duplicates, another role 1,
    an added turn with empty text 5, and a truncated turn that stays 5. Of the cheapest
    edits those whose initials come first in the alphabet are taken.

    The turns are (conv_id, pos, no, role, text), in order of pos and no. The report is
    (conv_id, blank, duplicate, truncated, illegal, cost, audit), illegal being the number
    of neighbours with roles out of order. Rows with a null conv_id form one
    conversation, and repeated rows are duplicates. Other columns are ignored. An
    empty table gives two empty ones.
    """
    turns, chunks = order_turns(rows)
    plan = saved(plan_repairs(chunks))
    order = Window.partitionBy("conv_id").orderBy("at")
    joint = F.struct(F.lag("final").over(order).alias("a"), F.col("first").alias("b"))
    legal = [F.struct(F.lit(a).alias("a"), F.lit(b).alias("b")) for a, b in sorted(LEGAL)]
    across = (joint["a"].isNotNull() & ~joint.isin(*legal)).cast("long")
    report = plan.withColumn("illegal", F.col("illegal") + across).groupBy("conv_id").agg(
        *[F.sum(c).alias(c) for c in ("blank", "duplicate", "truncated", "illegal", "cost")],
        F.array_sort(F.collect_list(F.struct("at", F.upper(F.concat_ws("", "edits")).alias("letters")))).alias("parts"))
    edits = plan.select("at", F.posexplode("edits").alias("no", "edit")).select(
        (F.col("at") + F.col("no")).alias("pos"), F.split("edit", "").alias("edit"))
    edited = turns.join(edits, "pos").select("*", F.posexplode("edit").alias("no", "letter")).where("letter != 'D'")
    role = F.when(F.col("letter") == "K", F.col("role")).when(F.col("letter").isin("i", "r"), "assistant").otherwise("user")
    text = F.when(F.lower("letter") == "i", "").otherwise(F.col("text"))
    return edited.select("conv_id", "pos", "no", role.alias("role"), text.alias("text")), report.select(
        "conv_id", "blank", "duplicate", "truncated", "illegal", "cost", F.concat_ws("", "parts.letters").alias("audit"))


def turn_digests(turns: DataFrame) -> DataFrame:
    """(conv_id, sha256) of each conversation's lines ``role:text``, joined by line feeds.

    A digest needs the turns one after the other, so one task reads a
    conversation, but as a stream.
    """
    ordered = turns.repartition("conv_id").sortWithinPartitions("conv_id", "pos", "no")

    def lines(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            yield from zip(*(batch.column(c).to_pylist() for c in ("conv_id", "role", "text")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = []
        for conv, own in groupby(lines(batches), key=lambda row: row[0]):
            digest = hashlib.sha256()
            for i, (_, role, text) in enumerate(own):
                digest.update(f"{chr(10) if i else ''}{role}:{text}".encode())
            found.append({"conv_id": conv, "sha256": digest.hexdigest()})
            if len(found) == 10_000:
                yield pa.RecordBatch.from_pylist(found)
                found = []
        if found:
            yield pa.RecordBatch.from_pylist(found)

    return ordered.mapInArrow(run, f"conv_id {turns.schema['conv_id'].dataType.simpleString()}, sha256 string")
