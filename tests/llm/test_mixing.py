"""Targets of a mix against plain arithmetic, for sources whose documents differ widely in length."""

from __future__ import annotations

import math
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from opsframe.llm import mixing

DOC = "doc_id long, text string, source string"


def plain_targets(sizes: dict[str, int], weights=(5, 2, 1), most=3) -> dict[str, float]:
    """Share out all words by weight; what a full source can't take goes to the others."""
    weight = {s: weights[i % len(weights)] for i, s in enumerate(sorted(sizes))}
    full: set[str] = set()
    while True:
        rest = sum(sizes.values()) - sum(most * sizes[s] for s in full)
        level = rest / (sum(weight[s] for s in sizes if s not in full) or 1)
        over = {s for s in sizes if s not in full and weight[s] * level > most * sizes[s]}
        if not over:
            return {s: most * sizes[s] if s in full else weight[s] * level for s in sizes}
        full |= over


def documents(*sources: tuple[str, list[int]]):
    lengths = [(s, n) for s, ns in sources for n in ns]
    return [(i, "w " * n, s) for i, (s, n) in enumerate(lengths)]


@pytest.mark.parametrize("sources", [
    # Few words, great weight: everything is taken three times.
    [("a", [20_000] + [20] * 1000), ("b", [300] * 700), ("c", [50] * 9000)],
    # A target of nearly three times the source: long documents are full, short ones make up for it.
    [("a", [30_000] + [20] * 2000), ("b", [300] * 100), ("c", [60] * 1000)],
    [("a", [900] * 2 + [7] * 3000), ("b", [1] * 500), ("c", [300, 200] + [3] * 8000), ("d", [0, 0])],
])
@pytest.mark.parametrize("preference", ["1", "log2(size + 16)", "size + 1", "1 / (size + 1)"])
def test_taken_words_meet_the_target(table, sources, preference):
    drawn = mixing.draw(table(documents(*sources), DOC), preference=F.expr(preference)).select("row.source", "size", "target", "copies").collect()
    taken, target = defaultdict(int), {}
    for r in drawn:
        taken[r.source] += r.copies * r["size"]
        target[r.source] = r.target
        assert 0 <= r.copies <= 3
    want = plain_targets({s: sum(ns) for s, ns in sources})
    for source, lengths in sources:
        assert math.isclose(target[source], want[source], abs_tol=1e-6)
        assert abs(taken[source] - want[source]) <= max(2, 0.01 * want[source]), (source, taken[source], want[source])
