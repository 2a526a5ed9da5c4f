"""The stored vector index against all pairs."""

from __future__ import annotations

from dataclasses import replace

import numpy as np

from opsframe.operators import vector_index as V
from opsframe.plans import logistics
from opsframe.sources.tables import read_table


def _true_neighbours(rows, k=5):
    """Similarities of each usable vector's nearest others of the same length, best first."""
    ok = [(i, np.asarray(v, float)) for i, v in rows if v and None not in v and np.isfinite(np.asarray(v, float)).all() and any(v)]
    unit = {i: v / np.linalg.norm(v) for i, v in ok}
    by_length = {}
    for i, v in unit.items():
        by_length.setdefault(len(v), []).append(i)
    out = {}
    for ids in by_length.values():
        m = np.stack([unit[i] for i in ids])
        sims = m @ m.T
        np.fill_diagonal(sims, -2)
        for i, row in zip(ids, sims):
            out[i] = np.sort(row)[::-1][:min(k, len(ids) - 1)]
    return out, unit


def _check(got, rows, least):
    true, unit = _true_neighbours(rows)
    answers = {}
    for r in sorted(got, key=lambda r: (r.vec_id, r.rank)):
        answers.setdefault(r.vec_id, []).append(r)
        assert r.vec_id != r.related_id and abs(unit[r.vec_id] @ unit[r.related_id] - r.similarity) < 1e-9
    good = 0
    for i, best in true.items():
        mine = answers.pop(i, [])
        assert [r.rank for r in mine] == list(range(1, len(best) + 1))
        assert len({r.related_id for r in mine}) == len(mine)
        assert mine == sorted(mine, key=lambda r: (-r.similarity, r.related_id))
        good += sum(r.similarity >= best[-1] - 1e-6 for r in mine)
    assert not answers
    assert good >= least * sum(map(len, true.values()))


def test_related_passages_of_the_tables(spark, sf001):
    rows = [(r.vec_id, r.embedding) for r in read_table(spark, sf001, "embeddings").collect()]
    _check(logistics.related_passages(spark, sf001).collect(), rows, 0.9)


def test_copies_lengths_and_unusable_vectors(spark, scratch):
    rng = np.random.default_rng(3)
    rows = [(i, rng.normal(size=8).tolist()) for i in range(120)]
    rows += [(200 + i, rows[0][1]) for i in range(60)]                     # a third are copies
    rows += [(300, [1.0, 2.0]), (301, [2.0, 1.0]), (302, [3.0])]           # lengths with few vectors or one
    rows += [(400, None), (401, []), (402, [0.0] * 8), (403, [float("nan")] * 8), (404, [float("inf")] * 8), (405, [1.0, None])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    V.build_index(df, f"{scratch}/index")
    index = V.open_index(spark, f"{scratch}/index")
    _check(V.related_vectors(index).collect(), rows, 0.9)
    # Answers are complete even where the nearest cell holds too few vectors.
    _check(V.related_vectors(replace(index, visits=1)).collect(), rows, 0)


def test_a_question_is_sent_once_to_a_section_however_many_cells_it_visits(spark, scratch, monkeypatch):
    rng = np.random.default_rng(4)
    rows = [(i, rng.normal(size=16).tolist()) for i in range(900)]
    index = V.build_index(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), f"{scratch}/index")
    cells = len(index.centres[16])
    assert cells > 2 * V.SECTIONS
    sent, asked = [], V._asked
    monkeypatch.setattr(V, "_asked", lambda *a: sent.append(asked(*a)) or sent[-1])
    _check(V.related_vectors(replace(index, visits=cells)).collect(), rows, 1)
    assert sent[0].count() == V.SECTIONS * len(rows)


def test_empty_table(spark, scratch):
    none = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert V.related_passages(spark, none, f"{scratch}/index").count() == 0
