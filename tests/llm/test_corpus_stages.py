"""Stages of the corpus preparation on small made-up documents."""

from __future__ import annotations

from corpus_pipeline import near_duplicate_removal, source_mixing


def test_near_copies_from_four_fifths_go(spark):
    # Made-up words. One changed word of 54 leaves 45 of 55 shingles in common, one of 44 only 35 of 45.
    long, short = [f"long{k}" for k in range(54)], [f"short{k}" for k in range(44)]
    texts = [words[:20] + [new] + words[21:] for words in (long, short) for new in ("one", "two")]
    docs = spark.createDataFrame([(k, " ".join(words)) for k, words in enumerate(texts)], "doc_id long, text string")
    assert sorted(r["doc_id"] for r in near_duplicate_removal(spark, docs, "").collect()) == [0, 2, 3]


def test_rows_that_repeat_id_and_text_stay_once(spark):
    rows = [(1, "one two three"), (1, "one two three"), (2, None), (2, None), (3, "four"), (3, "five")]
    found = near_duplicate_removal(spark, spark.createDataFrame(rows, "doc_id long, text string"), "").collect()
    assert sorted(map(tuple, found), key=str) == sorted(set(rows), key=str)


def test_mixing_keeps_columns_of_any_name(spark):
    rows = [(k, "one two three", None if k % 4 else "a", -k, "own") for k in range(40)] + [(50, None, "a", 0, "own")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, size long, target string")
    found = source_mixing(spark, docs, "")
    assert found.columns == docs.columns
    taken = found.collect()
    counts = {row: taken.count(row) for row in taken}
    assert {tuple(r) for r in taken} <= set(rows) and max(counts.values()) <= 2
    assert 50 <= len(taken) <= 62 and source_mixing(spark, docs.limit(0), "").count() == 0
