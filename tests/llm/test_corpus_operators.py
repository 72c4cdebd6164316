"""Corpus operators against brute force, on small made-up rows with nulls, ties and repeats."""

from __future__ import annotations

import hashlib
import os
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from slotscope.llm.chats import format_chats, summarise_chats
from slotscope.llm.lines import LineRules, clean_lines, judge
from slotscope.llm.main_text import blocks, label_blocks, labelled_pages, main_text, trained_on_layouts
from slotscope.llm.mixing import capped_targets, mix_sources, route
from slotscope.llm.near_duplicates import near_duplicates
from slotscope.llm.nearest import Collisions, nearest
from slotscope.llm.pieces import Encoder, cuts, decode, encode, settle
from slotscope.llm.repeated_spans import remove_repeats
from slotscope.llm.shards import assign_shards, jump_hash
from slotscope.llm.templates import TemplateError, compile_template
from slotscope.llm.warc import read_archives, write_archives

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def made_up(seed: int, count: int) -> str:
    """Random words in sentences; invented text, not data."""
    rng = np.random.default_rng(seed)
    return " ".join("".join(rng.choice(list("aeioustrn"), 6)) + ("." if k % 9 == 8 else "") for k in range(count))


def test_line_figures_match_a_count_by_hand():
    texts = [None, "", " \n\t", "a b c a b c", "x\nx\n x\nx", "é # $\r\n\né # $", made_up(1, 80)]
    figures, _, _ = judge(pa.array(texts), LineRules())
    for row, text in enumerate(texts):
        words = WORD.findall(text or "")
        windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
        repeated = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
        lines = [x for x in (text or "").split("\n") if WORD.search(x)]
        assert [figures[k][row] for k in ("n_words", "word_chars", "n_dup_lines", "n_repeat_words")] == [
            len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(repeated)]


def test_line_rules_clean_and_reject(spark):
    good, menu = made_up(2, 70).replace(". ", ".\n"), "home | news | about | help | shop | jobs"
    rows = [(1, f"{menu}\n{good}", 0), (2, "\n".join([good] + [f"{menu} {k}" for k in range(30)]), 0), (3, None, 0)]
    found = clean_lines(spark.createDataFrame(rows, "id long, text string, quality int")).collect()
    assert [(r["id"], r["quality"]["kept"]) for r in found] == [(1, True), (2, False), (3, False)]
    assert found[0]["text"] == good and found[2]["text"] is None


def test_near_duplicates_match_brute_force(spark):
    base = made_up(3, 200).split()
    texts = [" ".join(base[:k] + ["new"] * (k % 3) + base[k:]) for k in range(20, 180, 8)]
    texts += [texts[0].upper(), made_up(4, 100), "a b", "A  b", "", None]
    rows = [(k, text, 1) for k, text in enumerate(texts)] + [(None, "a b", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, component_id int")
    sets = []
    for text in texts:
        words = WORD.findall((text or "").lower())
        sets.append({tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    label = list(range(len(texts)))
    for _ in texts:
        for a, x in enumerate(sets):
            for b, y in enumerate(sets):
                if x and y and 100 * len(x & y) >= 85 * len(x | y):
                    label[a] = label[b] = min(label[a], label[b])
    found = {r["doc_id"]: (r["n_shingles"], r["component_id"], r["kept"]) for r in near_duplicates(docs).collect()}
    assert found.pop(None) == (1, None, True)
    assert found == {k: (len(sets[k]), label[k], label[k] == k) for k in range(len(texts))}


def test_repeated_passage_stays_once(spark):
    passage = made_up(5, 60) + "."
    rows = [(2, f"Own start here. {passage.capitalize()} Own end."), (1, passage.capitalize()), (3, None), (4, "")]
    found = {r["id"]: (r["text"], r["removed_words"]) for r in remove_repeats(
        spark.createDataFrame(rows, "id long, text string"), "id").collect()}
    assert found == {1: (rows[1][1], 0), 2: ("Own start here. Own end.", 60), 3: (None, 0), 4: ("", 0)}


def test_whole_sentences_stay_whole(spark):
    said = "Maria Silva studied " + made_up(9, 30) + "."
    rows = [(1, said), (2, f"Another author says that {said} The end of it.")]
    docs = spark.createDataFrame(rows, "id long, text string")
    whole = {r["id"]: r["text"] for r in remove_repeats(docs, "id", pasted=False).collect()}
    assert whole[1] == said and whole[2].startswith("Another author says that Maria Silva studied ")
    pasted = {r["id"]: r["text"] for r in remove_repeats(docs, "id").collect()}
    assert pasted == {1: said, 2: "Another author says that The end of it."}
    assert remove_repeats(docs.limit(0), "id").count() == 0


def test_a_long_line_may_mention_a_licence(spark):
    rows = [(1, f"{made_up(10, 150)} it is licensed under the terms {made_up(11, 150)}"),
            (2, f"{made_up(12, 90)}\nAll rights reserved. This text is licensed under the usual terms.")]
    found = clean_lines(spark.createDataFrame(rows, "id long, text string")).collect()
    assert [r["text"] for r in found] == [rows[0][1], made_up(12, 90)] and all(r["quality"]["kept"] for r in found)


def test_shards_move_only_to_the_new_one(spark):
    keys = np.arange(20_000, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    before, after = jump_hash(keys, 40), jump_hash(keys, 41)
    assert set(after[before != after]) == {40} and abs((before != after).mean() - 1 / 41) < 0.01
    rows = spark.range(500).withColumn("slot", F.lit("old"))
    found = assign_shards(rows, "id", 7, rows_per_part=10).toPandas()
    assert all(sorted(own["slot"]) == list(range(len(own))) for _, own in found.groupby("shard"))


def test_mix_reaches_targets(spark):
    assert route({("a", "b"): 100, ("a",): 50, ("b",): 10}, {"a": 120, "b": 60}, 2) == {
        ("a", "b"): 120, ("a",): 50, ("b",): 10}
    assert capped_targets({"a": 10, "b": 100}, {"a": 1, "b": 1}, 110, 2) == {"a": 20.0, "b": 90.0}
    rows = [(k, 1 + k % 13, ["a", None] if k % 3 else ["a"]) for k in range(300)] + [(None, 4, ["a"]), (7, 0, None)]
    docs = spark.createDataFrame(rows, "id long, size long, sources array<string>")
    found = mix_sources(docs, "id", "size", "sources", {"a": 900, None: 700}).collect()
    assert len(found) == len(rows) and {r["copies"] for r in found} <= {0, 1, 2}
    assert abs(sum(r["size"] * r["copies"] for r in found) - 1600) <= 13


def test_routes_fill_quotas_within_repeats():
    rng = np.random.default_rng(11)
    names = [None, "a", "b", "c"]
    for _ in range(200):
        patterns = {tuple(s for s in names if rng.random() < 0.5) or ("a",): int(rng.integers(1, 9)) for _ in range(4)}
        quotas, repeats = {s: int(rng.integers(0, 15)) for s in names}, int(rng.integers(1, 4))
        taken = route(patterns, quotas, repeats)
        assert all(0 <= taken[p] <= repeats * size for p, size in patterns.items())
        # The most that can flow is the least over all cuts: sources on one side, the patterns they can't take on the other.
        cuts = [sum(quotas[s] for s in own) + sum(repeats * size for p, size in patterns.items() if not own.issuperset(p))
                for k in range(16) for own in [{s for i, s in enumerate(names) if k >> i & 1}]]
        assert sum(taken.values()) == min(cuts)


def test_nearest_is_exact_on_few_vectors(spark):
    vectors = np.random.default_rng(6).normal(size=(60, 8))
    vectors[7] = vectors[3]
    rows = [(k, v.tolist()) for k, v in enumerate(vectors)]
    odd = [(100, None), (101, [0.0] * 8), (102, [None] + [1.0] * 7), (103, [float("nan")] * 8)]
    found = nearest(spark.createDataFrame(rows + odd, "id long, v array<double>"), "id", "v", F.col("id") % 20 == 0)
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    for query in (0, 20, 40):
        scores = unit @ unit[query]
        best = sorted((k for k in range(60) if k != query), key=lambda k: (-round(scores[k], 12), k))[:5]
        assert [r["vec_id"] for r in found.where(F.col("query_id") == query).orderBy("rank").collect()] == best


def test_nearest_by_collisions_recalls_most_neighbours(spark):
    rng = np.random.default_rng(12)
    centres = rng.normal(size=(40, 32))
    vectors = centres[rng.integers(0, 40, 4_000)] + 0.6 * rng.normal(size=(4_000, 32))
    rows = spark.createDataFrame([(k, v.tolist()) for k, v in enumerate(vectors)], "id long, v array<double>")
    found: dict[int, set] = {}
    for r in nearest(rows, "id", "v", F.col("id") % 50 == 0, how=Collisions(vectors_per_block=2_500)).collect():
        found.setdefault(r["query_id"], set()).add(r["vec_id"])
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    hits = [len(found[q] & set(np.argsort(-(unit @ unit[q]))[1:6].tolist())) for q in range(0, 4_000, 50)]
    assert sum(hits) >= 0.9 * 5 * len(hits)


def test_nearest_finds_different_ids_among_repeated_rows(spark):
    vectors = np.random.default_rng(7).normal(size=(40, 8))
    rows = [(k, v.tolist()) for k, v in enumerate(vectors)]
    near = [(k, (vectors[0] + vectors[k] / 99).tolist()) for k in (1, 2)]
    found = nearest(spark.createDataFrame(rows + rows[:9] * 7 + near * 3, "id long, v array<double>"),
                    "id", "v", F.col("id") == 0).orderBy("rank").collect()
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    others = sorted(range(3, 40), key=lambda k: -(unit[k] @ unit[0]))
    assert {r["vec_id"] for r in found[:2]} == {1, 2} and [r["vec_id"] for r in found[2:]] == others[:3]


def test_archives_give_pages_back(spark):
    page = "<p>" + "é" * 80
    rows = [(1, "http://a/ü", page), (2, None, page), (3, "x", None), (4, "x", "short"), (5, "x", "short"),
            (None, "x", page)]
    files = write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"))
    found = {r["page_id"]: r for r in read_archives(files, split_bytes=97).collect()}
    assert {k: (r["record_type"], r["refers_to"]) for k, r in found.items()} == {
        1: ("response", None), 2: ("revisit", 1), 3: ("response", None), 4: ("response", None), 5: ("response", None),
        None: ("revisit", 1)}
    assert found[1]["payload"].decode() == page and found[2]["payload_bytes"] == len(page.encode())


def test_chats_survive_marks_in_their_texts(spark):
    # Invented turns that look like the template's own marks.
    tricky = "\\<turn> </turn>\\turn> <text>"
    rows = [(1, 1, "assistant", tricky), (1, 0, "user", tricky), (2, 0, None, None)]
    found = {r["conv_id"]: r for r in summarise_chats(format_chats(
        spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))).collect()}
    said = f"user\n{tricky}\nassistant\n{tricky}\n"
    assert found[1]["turns_sha256"] == hashlib.sha256(said.encode()).hexdigest()
    assert found[1]["loss_sha256"] == hashlib.sha256(tricky.encode()).hexdigest()
    assert (found[2]["n_turns"], found[2]["loss_chars"]) == (1, 0)


@pytest.mark.parametrize("source", ["{{ x.__class__() }}", "{{ open('x') }}", "{% for a in b %}", "{% endif %}"])
def test_templates_refuse(source):
    with pytest.raises(TemplateError):
        compile_template(source)


def test_pieces_by_chunks_match_the_library(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    with open(path, "rb") as file:
        known = Encoder(file.read())
    text = "thequickbrownfoxjumpsoverthelazydog" * 9
    places = cuts(" " + text, 50)
    states = [known.states(" " + text, cut) for cut in places]
    assert max(map(len, states)) > 1
    best = settle([known.transfer(" " + text, a, b) for a, b in zip(states, states[1:])])
    ends = [own[k][1] for own, k in zip(states, best)]
    ids = b"".join(known.part((" " + text)[a:b]) for a, b in zip(ends, ends[1:]))
    assert np.frombuffer(ids, np.int32).tolist() == known.model.encode(text)
    texts = [text, None, "", " ", "a  b \n", "数 é", made_up(8, 90)]
    docs = spark.createDataFrame([(x, 1, "own") for x in texts], "text string, ids int, key string")
    rows = encode(docs, path, restored="same", chunk_chars=64).withColumn("back", decode(F.col("ids"), path))
    found = {r["text"]: (r["ids"], r["back"], r["same"], r["key"]) for r in rows.collect()}
    assert found == {x: (None if x is None else known.model.encode(x), x, True, "own") for x in texts}
    assert encode(docs.limit(0), path).count() == 0


def test_main_text_on_held_out_layouts(spark):
    model = trained_on_layouts(150)
    right = [found == bool(label) for page in labelled_pages(100, seed=9) for part in [label_blocks(page)]
             for found, label in zip(model.article(part[0]), part[1])]
    assert np.mean(right) > 0.98
    page = "<nav><a href=x>Menu</a></nav><article><p>One &amp; <b>two</b>\n three.<p>Four five six.</article><footer>End"
    rows = spark.createDataFrame([(1, "u", page), (2, None, None), (3, "u", "")], "page_id long, url string, html string")
    assert [r["text"] for r in main_text(rows, model).collect()] == ["One & two three. Four five six.", "", ""]
    assert [b.text for b in blocks("""<p class="a"">One<p title=it's>Two<p title='a>b'>Three""")] == ["One", "Two", "Three"]
    story = "<nav><a href=x>Menu</a></nav><div class='header-image post'><p>One two three. Four five.<p>Six seven eight.</div>"
    assert [b.text for b, good in zip(blocks(story), model.article(blocks(story))) if good] == [
        "One two three. Four five.", "Six seven eight."]
    assert [b.text for b in blocks("<script>var t='</p>'</script>a<!-- b")] == ["a"]
