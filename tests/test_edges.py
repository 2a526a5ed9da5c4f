"""Rows that are easily lost: groups without a name, and order lines with rare separators."""

from __future__ import annotations

import datetime as dt
import os
import re

import pytest
from opsframe.session import work_path
from opsframe.streaming.sinks import VersionedTable


def test_upsert_keeps_its_rows_when_the_table_cannot_be_read(spark, scratch):
    maps = f"{scratch}/maps"
    with open(maps, "w") as f:
        f.write("not a table")  # made up: stands for a storage error
    with pytest.raises(Exception):
        VersionedTable(scratch, "k", "v").merge(spark.createDataFrame([(1, 1)], "k int, v int"), 0)
    assert open(maps).read() == "not a table" and os.listdir(scratch) == ["maps"]


def test_results_for_two_inputs_have_folders_of_their_own(spark):
    assert work_path(spark, "x", source="/a") == work_path(spark, "x", source="/a/") != work_path(spark, "x", source="/b")
