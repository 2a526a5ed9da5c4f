"""Cleaning steps on small made-up tables with the awkward cases a raw drop has."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from opsframe.operators import clean as C
from opsframe.sources.files import read_csv, read_json, unique_header, write_processed


def test_normalized_names_collide_and_keep_punctuation():
    names = [" Order ID ", "order id", "Total  Price", "STATUS", "a.b", "x`y", "camelCase"]
    assert C.normalized_names(names) == ["order_id", "order_id_2", "total__price", "status", "a.b", "x`y",
                                         "camelcase"]


def test_unique_header_like_common_readers():
    assert unique_header(["a", "a", "", "a"]) == ["a", "a.1", "Unnamed: 2", "a.2"]


def test_zero_rows_drop_every_column(spark):
    df = spark.createDataFrame([], "a long, b string")
    assert C.drop_empty_columns(df).columns == []


def test_nan_counts_as_missing_and_dedup_treats_signed_zero_equal(spark):
    rows = [(1, float("nan"), None, 0.0), (1, None, None, -0.0), (2, float("nan"), None, 1.0)]
    df = spark.createDataFrame(rows, "k long, allnan double, allnull string, z double")
    out = C.clean_table(df)
    assert out.columns == ["k", "z"]
    assert sorted((r.k, r.z) for r in out.collect()) == [(1, 0.0), (2, 1.0)]


def test_fill_before_dedup_and_required_uses_raw_names(spark):
    rows = [(1, None, "x"), (1, "unknown", "x"), (2, "a", None)]
    df = spark.createDataFrame(rows, "`Order ID` long, Reason string, Note string")
    out = C.clean_table(df, required=["Note"], fill={"Reason": "unknown"})
    assert out.columns == ["order_id", "reason", "note"]
    assert out.collect() == [(1, "unknown", "x")]


def test_fill_with_wrong_type_raises(spark):
    df = spark.createDataFrame([(1, "a")], "n long, s string")
    with pytest.raises(TypeError):
        C.fill_missing(df, {"s": 0})


def test_naming_dropped_column_raises(spark):
    df = spark.createDataFrame([(1, None)], "n long, e string")
    with pytest.raises(ValueError):
        C.clean_table(df, required=["e"])


def test_count_duplicates_on_empty_input(spark):
    df = spark.createDataFrame([], "a long")
    assert C.count_duplicates(df).collect()[0].asDict() == {"rows_before": 0, "rows_after": 0, "rows_dropped": 0}


def test_cleaning_report(spark):
    rows = [(1, "a", None), (1, "a", None), (2, None, None)]
    df = spark.createDataFrame(rows, "`Id ` long, Name string, Empty string")
    r = C.cleaning_report(df, fill={"Name": "n/a"}).collect()[0]
    assert (r.rows_in, r.cols_in, r.cols_after_empty_drop, r.final_columns, r.rows_dropped_duplicates,
            r.rows_out, r.cols_out) == (3, 3, 2, ["id", "name"], 1, 2, 2)


def test_csv_tokens_quotes_newlines_and_types(spark, scratch):
    # Made-up raw export with repeated and empty headers, quoted line breaks,
    # doubled quotes and the usual missing-value spellings.
    text = ('id,id,,flag,amount,note\r\n'
            '1,01,x,true,1.5,"said ""hi""\nthen left"\r\n'
            '2,NA,y,False,NaN, NA \r\n'
            '3,,z,TRUE,-2e3,#N/A\r\n')
    path = os.path.join(scratch, "drop.csv")
    with open(path, "w", newline="") as f:
        f.write(text)
    df = read_csv(spark, path, multiline=True)
    assert df.columns == ["id", "id.1", "Unnamed: 2", "flag", "amount", "note"]
    types = dict((f.name, f.dataType.simpleString()) for f in df.schema.fields)
    assert types == {"id": "bigint", "id.1": "bigint", "Unnamed: 2": "string", "flag": "boolean",
                     "amount": "double", "note": "string"}
    rows = sorted(df.collect(), key=lambda r: r.id)
    assert rows[0]["note"] == 'said "hi"\nthen left'
    assert rows[0]["id.1"] == 1 and rows[1]["id.1"] is None
    assert rows[1]["amount"] is None and rows[2]["amount"] == -2000.0
    assert rows[1]["note"] == " NA " and rows[2]["note"] is None


def test_json_lines_with_omitted_keys(spark, scratch):
    path = os.path.join(scratch, "t.jsonl")
    with open(path, "w") as f:
        f.write('{"id": 1, "text": "a\\r\\nb \\ud83d\\ude00"}\n{"id": 2}\n')
    df = read_json(spark, path, schema="id long, text string, extra int")
    assert sorted(df.collect()) == [(1, "a\r\nb \U0001F600", None), (2, None, None)]


def test_write_processed_replaces_on_rerun(spark, scratch):
    df = spark.createDataFrame([(1, "2024-01-01"), (2, "2024-02-01")], "id long, d string") \
        .withColumn("d", F.col("d").cast("date"))
    out = os.path.join(scratch, "p")
    write_processed(df, out, ["d"])
    again = write_processed(df, out, ["d"])
    assert sorted(again.collect()) == sorted(df.collect())
    assert again.schema == df.schema


def test_profile_columns_counts_nan_as_missing(spark):
    df = spark.createDataFrame([(1.0, "a"), (float("nan"), None), (None, "b")], "x double, s string")
    got = [tuple(r) for r in C.profile_columns(df).orderBy("position").collect()]
    assert got == [(1, "x", "double", 1), (2, "s", "string", 2)]
