"""Components found by tasks and star rounds agree with a walk over the graph."""

from __future__ import annotations

import random

import pytest

from slotscope.operators.components import connected_components


@pytest.mark.parametrize("links_per_task", [2_000_000, 40])
def test_components_match_a_walk(spark, links_per_task):
    rng = random.Random(3)
    links = [(rng.randrange(120), rng.randrange(120)) for _ in range(70)] + [(k, k + 1) for k in range(200, 240)]
    label = {n: n for link in links for n in link}
    for _ in label:
        for a, b in links:
            label[a] = label[b] = min(label[a], label[b])
    rows = spark.createDataFrame([*links, (None, 5)], "a long, b long").checkpoint()
    found = {r["node"]: r["component"] for r in connected_components(rows, links_per_task=links_per_task).collect()}
    assert found == {n: c for n, c in label.items() if any(n in x and x[0] != x[1] for x in links)}


def test_no_links(spark):
    assert connected_components(spark.createDataFrame([], "a string, b string")).isEmpty()
