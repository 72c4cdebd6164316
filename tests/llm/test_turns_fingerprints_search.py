"""Turn repair, fingerprints and ranked search against brute force, on made-up rows with nulls, ties and repeats."""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from slotscope.llm import ranked_search as search
from slotscope.llm import turn_repair as repair
from slotscope.llm.weighted_fingerprints import fingerprints, likeness

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def brute_repair(turns: list[tuple[str, str]]) -> tuple[int, str, list[tuple[str, str]]]:
    """Cost, initials and result of the best edits, forwards over all states with their whole histories."""
    def with_added(reached: dict) -> dict:
        for _ in range(3):
            for state, (cost, audit, kept) in list(reached.items()):
                role = "assistant" if state == 2 else "user"
                option = (cost + 5, audit + "I", [*kept, (role, "")])
                then = repair.DUE[state]
                reached[then] = min(reached.get(then, option), option, key=lambda o: o[:2])
        return reached

    reached, seen = with_added({0: (0, "", [])}), set()
    for role, text in turns:
        core, following = text.strip(repair.WHITE), {}
        for state, (cost, audit, kept) in reached.items():
            options = [(state, (cost + 2, audit + "D", kept))]
            if core and (role, text) not in seen:
                price = cost + 5 * (core[-1] not in ".!?")
                due = "assistant" if state == 2 else "user"
                options.append((repair.DUE[state], (price + 1, audit + "R", [*kept, (due, text)])))
                if role[:1] in repair.KEPT[state]:
                    options.append((repair.KEPT[state][role[:1]], (price, audit + "K", [*kept, (role, text)])))
            for then, option in options:
                following[then] = min(following.get(then, option), option, key=lambda o: o[:2])
        reached = with_added(following)
        seen.add((role, text))
    return min((reached[s] for s in (0, 3) if s in reached), key=lambda o: o[:2])


def test_repairs_are_cheapest_over_chunks(spark, monkeypatch):
    monkeypatch.setattr(repair, "CHUNK_BITS", 2)
    rng = np.random.default_rng(3)
    # Made-up turns with roles out of order, blanks, repeats and cut sentences.
    rows = [(conv, turn, str(rng.choice(["user", "assistant", "system", "tool"], p=[.45, .4, .1, .05])),
             str(rng.choice([f"Say {turn}.", f"Cut {turn}", "Again!", " \n"], p=[.6, .15, .15, .1])))
            for conv, length in enumerate([1, 2, 30, 55, 9, 14]) for turn in range(length)]
    rows += [(7, None, None, None), (None, 1, "user", "Hello."), (None, 2, "assistant", "Yes.")]
    turns, report = repair.repair_turns(
        spark.createDataFrame([(*r, 0) for r in rows], "conv_id long, turn long, role string, text string, pos int"))
    found = {r["conv_id"]: r for r in report.collect()}
    kept: dict = {}
    for r in turns.orderBy("pos", "no").collect():
        kept.setdefault(r["conv_id"], []).append((r["role"], r["text"]))
    assert set(found) == {r[0] for r in rows}
    for conv, row in found.items():
        cost, audit, result = brute_repair([(r or " ", t or " ") for c, _, r, t in rows if c == conv])
        assert (row["cost"], row["audit"], kept.get(conv, [])) == (cost, audit, result)
    assert repair.turn_digests(turns).count() == len(kept)


def test_repair_of_nothing(spark):
    turns, report = repair.repair_turns(spark.createDataFrame([], "conv_id long, turn long, role string, text string"))
    assert turns.count() == report.count() == 0


def test_fingerprints_agree_as_often_as_weights_overlap(spark):
    rng = np.random.default_rng(4)
    texts = [" ".join(rng.choice([f"w{i}" for i in range(60)], 150)) for _ in range(12)]
    rows = [(i, a, b, "old") for i, (a, b) in enumerate(zip(texts, texts[1:]))]
    rows += [(90, texts[0], texts[0].upper(), ""), (91, None, " \n", ""), (92, "a", "", ""), (92, "a", "", "")]
    docs = spark.createDataFrame(rows, "id int, a string, b string, fa string")
    found = fingerprints(docs, {"a": "fa", "b": "fb"}, 512).withColumn("near", likeness(F.col("fa"), F.col("fb"))).collect()
    assert len(found) == len(rows)
    for r in found[:11]:
        one, other = Counter(r["a"].split()), Counter(r["b"].split())
        assert abs(r["near"] - (one & other).total() / (one | other).total()) < 0.09
    assert [r["near"] for r in found[11:]] == [1, 1, 0, 0]
    assert fingerprints(docs.limit(0), {"a": "f"}).count() == 0


def test_fingerprint_does_not_depend_on_neighbours(spark):
    long = " ".join(f"word{i % 9_000}" for i in range(20_000))
    together, *alone = (
        [r["f"] for r in fingerprints(spark.createDataFrame(list(enumerate(texts)), "no int, text string").coalesce(1),
                                      {"text": "f"}).orderBy("no").collect()]
        for texts in ([long, "x y"], [long], ["x y"]))
    assert together == [*alone[0], *alone[1]]


def test_fingerprints_are_made_by_spark_alone(spark):
    docs = spark.createDataFrame([("a b a",)], "text string")
    plan = fingerprints(docs, {"text": "f"})._jdf.queryExecution().executedPlan().toString()
    assert "Arrow" not in plan and "Python" not in plan and "Exchange" not in plan


def test_ranked_search_matches_brute_force(spark, monkeypatch):
    monkeypatch.setattr(search, "BLOCK_PLACES", 900)
    rng = np.random.default_rng(5)
    vocabulary = [f"t{i}" for i in range(40)] + ["É", "数"]
    odds = 1 / np.arange(1, 43)
    docs = [(i, " ".join(rng.choice(vocabulary, rng.integers(1, 60), p=odds / odds.sum()))) for i in range(300)]
    docs += [(300 + i, docs[7][1].upper()) for i in range(15)] + [(400, None), (401, ""), (402, "t1,T1;t2")]
    items = [(i, " ".join(rng.choice(vocabulary, 6))) for i in range(12)] + [(50, None), (51, "unknown"), (None, "t3 T3")]
    lower = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    bags = {i: Counter(TERM.findall((text or "").translate(lower))) for i, text in docs}
    held = Counter(t for bag in bags.values() for t in bag)
    n_docs, n_terms, expected = sum(map(bool, bags.values())), sum(b.total() for b in bags.values()), []
    for item, text in items:
        scores = []
        for doc, bag in bags.items():
            m = 10 + 90 * bag.total() * n_docs // n_terms
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held[t] + 1)))
                        * (10**9 * bag[t] // (1000 * bag[t] + 8 * m))
                        for t in set(TERM.findall((text or "").translate(lower))) if bag[t])
            scores += [(-score, doc)] * (score > 0)
        expected += [(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:10], 1)]
    queries = spark.createDataFrame([(*r, 1) for r in items], "item_id long, text string, score int")
    table = spark.createDataFrame([*docs, (None, "t1 t2")], "doc_id long, text string").repartition(3)
    found = search.ranked_search(queries, table)
    assert sorted(map(tuple, found.collect()), key=str) == sorted(expected, key=str)
    monkeypatch.setattr(search, "TERMS_PER_PASS", 20)
    assert sorted(map(tuple, search.ranked_search(queries, table).collect()), key=str) == sorted(expected, key=str)
    assert search.ranked_search(queries, table.limit(0)).count() == 0
    assert search.ranked_search(queries.limit(0), table).count() == 0
