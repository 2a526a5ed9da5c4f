"""The vector join against all pairs."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from opsframe.llm.components import components, local_roots
from opsframe.llm.vectors import _join_sections, _meetings, similar_vectors

SCHEMA = "vec_id long, embedding array<float>, links string"


def test_links_match_all_pairs(table):
    rng = np.random.default_rng(5)
    x = rng.standard_normal((12, 16)).repeat(20, 0) + 0.25 * rng.standard_normal((240, 16))
    x[30:60] = x[30]
    odd = [None, [0.0] * 16, [float("nan")] + [1.0] * 15, [None] + [1.0] * 15, [float("inf")] * 16]
    rows = [(i, v.tolist(), "x") for i, v in enumerate(x.astype(np.float32))] + [(900 + i, v, "x") for i, v in enumerate(odd)]
    got = {r.vec_id: (r.n_links, r.component_id) for r in similar_vectors(table(rows, SCHEMA)).collect()}
    v = x.astype(np.float32).astype(float)
    v /= np.linalg.norm(v, axis=1, keepdims=True)
    near = (v @ v.T >= 0.9) & ~np.eye(len(v), dtype=bool)
    roots = local_roots(*np.nonzero(near), len(v))
    assert got == {i: (int(near[i].sum()), int(roots[i])) for i in range(len(v))} | {900 + i: (0, 900 + i) for i in range(len(odd))}
    assert similar_vectors(table([], SCHEMA)).count() == 0


def test_a_block_is_sent_once_for_each_section(table):
    boxes = [(b, b // 10, [0.0, 0.0], [0.1, 0.1]) for b in range(40)] + [(40, 4, [5.0, 0.0], [5.1, 0.1])]
    sent = [tuple(r) for r in _meetings(table(boxes, "block long, section long, low array<double>, high array<double>"), 0.4).collect()]
    assert sorted(sent) == sorted([(min(s, b // 10), max(s, b // 10), b // 10, b) for b in range(40) for s in range(4)] + [(4, 4, 4, 40)])


def test_joined_sections_match_all_pairs():
    rng = np.random.default_rng(2)
    x = (rng.standard_normal((9, 8)).repeat(10, 0) + 0.2 * rng.standard_normal((90, 8)))[rng.permutation(90)]
    near = x @ x.T >= 0.9 * np.sqrt((x * x).sum(1)[:, None] * (x * x).sum(1))
    links = np.zeros(90, int)
    for i, j in ((0, 0), (0, 1), (1, 1)):
        rows = [{"i": i, "j": j, "section": b // 2, "block": b, "ids": range(b * 25, min(90, b * 25 + 25)), "copies": [1] * min(25, 90 - b * 25),
                 "data": x[b * 25:b * 25 + 25].tobytes()} for b in range(4) if b // 2 in (i, j)]
        rows = [r | {"ids": list(r["ids"])} for r in rows]
        for r in _join_sections(np.eye(8), np.float64, 0.9)(pa.Table.from_pylist(rows)).to_pylist():
            links[r["id"]] += r["links"]
    assert links.tolist() == (near.sum(1) - 1).tolist()


def test_components_of_a_long_chain(table):
    order = np.random.default_rng(1).permutation(60)
    links = [(int(a), int(b)) for a, b in zip(order[:-1], order[1:])] + [(100, 101)]
    got = {r.id: r.component_id for r in components(table(links, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(60)} | {100: 100, 101: 100}
