"""The prefix tree of conversations against one built turn by turn in plain Python.

All conversations here are made up for the tests.
"""

from __future__ import annotations

import random
from hashlib import sha256

from pyspark.sql import functions as F

from opsframe.llm.turn_tree import conversation_tree

TURN = "conv_id long, turn long, role string, text string, depth string, weight int"
COLUMNS = ["depth", "conv_id", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


def plain_tree(talks: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    members: dict[tuple, list[int]] = {}
    for conv, turns in talks.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(conv)
    rows = []
    for node, convs in members.items():
        below = [n for n in members if n[:len(node)] == node]
        parents = {n[:-1] for n in members if n}
        ends = ",".join(str(c) for c in sorted(convs) if len(talks[c]) == len(node))
        rows.append((len(node), min(convs), min(members[node[:-1]]) if node else None, len(convs),
                     sum(len(n) == len(node) + 1 for n in below), sum(n not in parents for n in below),
                     sum((len(members[n]) - 1) * len(n[-1][1].encode()) for n in below if n), sha256(ends.encode()).hexdigest()))
    return sorted(rows, key=str)


def found(df) -> list[tuple]:
    return sorted((tuple(r[c] for c in COLUMNS) for r in df.collect()), key=str)


def as_rows(talks):
    rows = [(c, i, role, text, "x", 1) for c, turns in talks.items() for i, (role, text) in enumerate(turns)]
    random.Random(3).shuffle(rows)
    return rows


def test_tree_equals_one_built_turn_by_turn(table, spark):
    rng = random.Random(5)
    say = [("user", "ñ hello"), ("user", ""), ("assistant", "hi"), ("assistant", "Ñ yes"), ("", "x" * 5000)]
    talks = {c: [rng.choice(say[:3] if rng.random() < .8 else say) for _ in range(rng.choice([0, 1, 2, 3, 3, 6]))] for c in range(900)}
    talks |= {2000 + c: say[:2] for c in range(500)}  # a group of copies
    ids = spark.createDataFrame([(c,) for c in talks] + [(None,)], "conv_id long")
    assert found(conversation_tree(table(as_rows(talks), TURN), ids)) == plain_tree(talks)


def test_missing_values_and_repeated_rows(table):
    rows = [(1, None, None, None, "x", 1), (1, 0, "user", "a", "x", 1), (1, 0, "user", "a", "x", 1), (None, 0, "user", "b", "x", 1),
            (2, 5, "", "", "x", 1), (3, -4, "", None, "x", 1)]
    want = {1: [("", ""), ("user", "a"), ("user", "a")], 2: [("", "")], 3: [("", "")]}
    assert found(conversation_tree(table(rows, TURN))) == plain_tree(want)


def test_no_conversations_and_only_silent_ones(table, spark):
    none = table([], TURN)
    assert conversation_tree(none).count() == 0
    silent = conversation_tree(none, spark.createDataFrame([(4,), (7,), (4,)], "conv_id long"))
    assert found(silent) == plain_tree({4: [], 7: []})


def test_one_very_long_conversation_and_its_beginning(table):
    turns = [("user", str(i)) for i in range(3000)]
    rows = [(9, i, r, t, "x", 1) for i, (r, t) in enumerate(turns)] + [(4, i, r, t, "x", 1) for i, (r, t) in enumerate(turns[:2000])]
    got = conversation_tree(table(rows, TURN))
    assert got.count() == 3001 and got.filter("n_leaves = 1").count() == 3001
    saved = sum(len(t) for _, t in turns[:2000])
    root = got.filter(F.col("depth") == 0).first()
    assert (root.conv_id, root.n_convs, root.saved_tokens) == (4, 2, saved)
    assert got.filter("depth = 2001").first().parent_conv_id == 4
