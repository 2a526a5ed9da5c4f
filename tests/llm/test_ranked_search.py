"""Ranked search against plain scoring of every document.  All texts are made up for the tests."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from opsframe.llm.ranked_search import search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
FOLD = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
DOC = "doc_id long, text string, rank string, score string, item_id string"
ITEM = "item_id long, text string, rank string, doc_id string"


def terms(text):
    return Counter(TERM.findall((text or "").translate(FOLD)))


def plain_search(docs, items, top):
    held = [(i, terms(t)) for i, t, *_ in docs]
    held = [(i, t) for i, t in held if t]
    n_docs, n_all = len(held), sum(sum(t.values()) for _, t in held)
    df = Counter(t for _, d in held for t in d)
    out = {}
    for item, asked in items.items():
        scores = []
        for i, d in held:
            m = 75 + 25 * sum(d.values()) * n_docs // n_all
            score = sum(times * math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (10**9 * d[t] // (1000 * d[t] + 12 * m))
                        for t, times in asked.items() if t in d)
            if score > 0:
                scores.append((-score, i is not None, i or 0, i))
        out |= {(item, r): (s[3], -s[0]) for r, s in enumerate(sorted(scores)[:top], 1)}
    return out


def found(df):
    return {(r.item_id, r["rank"]): (r.doc_id, r.score) for r in df.collect()}


@pytest.mark.parametrize("terms_at_once", [5, 100_000])
def test_ranks_equal_plain_scoring(table, terms_at_once):
    rng = random.Random(2)
    words = [f"w{i}" for i in range(300)] + ["Ñandú", "ÉCLAIR", "日本", "K"]
    say = lambda n: " ".join(words[min(int(rng.expovariate(.02)), 303)] for _ in range(n)) + ", W1_w2-W3"
    docs = [(i, say(rng.choice([1, 5, 60, 200])), "x", "x", "x") for i in range(3000)]
    docs += [(i, "w7 w8 copy", "x", "x", "x") for i in range(5000, 6000)] + [docs[5]] * 3  # copies, and repeated rows
    docs += [(None, "w7 w7 copy", "x", "x", "x"), (-3, None, "x", "x", "x"), (-4, " .,;", "x", "x", "x"), (-5, "w9 " * 30000, "x", "x", "x")]
    rows = [(1, "w1 w2 w2 w150, ÑandÚ 日本"), (2, "copy w7"), (3, "unheard of"), (4, None), (5, ""), (6, say(80)), (6, "W9"), (7, docs[9][1]), (None, "w9 w9 k")]
    items: dict = {}
    for i, t in rows:
        items.setdefault(i, Counter()).update(terms(t))
    got = search(table(docs, DOC), table([(i, t, "x", "x") for i, t in rows + rows[:2]], ITEM), terms_at_once=terms_at_once)
    assert got.columns == ["item_id", "rank", "doc_id", "score"]
    assert found(got) == plain_search(docs, items, 20)


def test_nothing_to_search(table):
    some = table([(1, "a b", "x", "x")], ITEM)
    assert search(table([], DOC), some).count() == 0
    assert search(table([(1, "a b", "x", "x", "x")], DOC), table([], ITEM)).count() == 0
    assert search(table([(1, "a b", "x", "x", "x")], DOC), some, top=1).count() == 1
