"""Shards along the Hilbert curve: the curve itself, exact cuts, and what files they let a reader skip."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest

from opsframe.llm.sharding import hilbert_index, shard_documents, write_shards

DOC = "doc_id long, lang string, source string, shard string, size double"


@pytest.mark.parametrize(("dimensions", "bits"), [(1, 4), (2, 4), (3, 3), (4, 2)])
def test_curve_visits_every_cell_by_steps_of_one(dimensions, bits):
    cells = np.stack([c.ravel() for c in np.meshgrid(*[np.arange(1 << bits)] * dimensions)])
    place = hilbert_index(cells, bits)
    assert sorted(place) == list(range(cells.shape[1]))
    steps = np.abs(np.diff(cells[:, np.argsort(place)], axis=1)).sum(axis=0)
    assert (steps == 1).all()


def documents(n):
    rows = [(i, ("de", "en", "es", None)[i * 7 % 4], "https://made-up/" + "abc"[min(i * 31 % 9, 2)], "x", float(i * 13 % 101)) for i in range(n)]
    return rows + [(None, None, None, None, None), (5, "en", "", "x", float("nan")), (5, "en", "ñ" * 5000, "x", 1.0)] + rows[:1] * 40


@pytest.mark.parametrize("shards", [1, 16, 5000])
def test_shards_hold_equally_many_rows_without_gaps(table, shards):
    rows = documents(2000)
    got = shard_documents(table(rows, DOC), ["lang", "source", "size"], shards).collect()
    assert Counter((r.doc_id, r.lang, r.source) for r in got) == Counter(r[:3] for r in rows)
    slots: dict[int, list[int]] = {}
    for r in got:
        slots.setdefault(r.shard, []).append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert set(slots) <= set(range(shards)) and max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    assert len(slots) == min(shards, len(rows))


def test_empty_table(table):
    got = shard_documents(table([], DOC), ["lang", "size"])
    assert got.count() == 0 and got.columns == ["doc_id", "lang", "source", "size", "shard", "slot"]


def test_filters_on_any_column_skip_most_files(table, spark, scratch):
    rows = [(i, ("de", "en", "es", "fr")[i * 7 % 4], "s" + str(i * 31 % 8), "x", float(i * 13 % 1009)) for i in range(8000)]
    write_shards(table(rows, DOC), f"{scratch}/shards", ["lang", "source", "size"])
    stored = spark.read.parquet(f"{scratch}/shards")
    assert stored.count() == len(rows)
    ranges = stored.selectExpr("*").groupBy("shard").agg(
        {"lang": "min", "size": "min", "source": "min"}).join(stored.groupBy("shard").agg({"lang": "max", "size": "max", "source": "max"}), "shard").collect()
    assert len(ranges) == 16
    read = {"lang": sum(r["min(lang)"] <= "de" for r in ranges), "source": sum(r["min(source)"] <= "s0" for r in ranges),
            "size": sum(r["min(size)"] <= 100 for r in ranges)}
    assert max(read.values()) <= 8, read
