"""Readers for raw CSV and JSON drops, and the processed-table sink.

``read_csv`` follows the conventions of common data-frame libraries rather
than Spark's CSV defaults: a fixed set of missing-value tokens becomes
NULL, repeated or empty header names are made unique the same way, and a
column's type is the narrowest of bigint, double, boolean or string that
fits every non-missing value.  The type decision is one aggregate over the
scan (a partial per task), after which each column is cast once.
"""

from __future__ import annotations

import csv as _csv
import io as _io
from typing import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from opsframe.functions.numbers import DECIMAL_PATTERN, INTEGER_PATTERN
from opsframe.functions.text import full_match

# Default missing-value tokens of common CSV readers (exact, case-sensitive,
# untrimmed): the empty string and these nineteen spellings.
DEFAULT_NA_VALUES = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
    "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a",
    "nan", "null",
)

TRUE_VALUES = ("True", "TRUE", "true")
FALSE_VALUES = ("False", "FALSE", "false")


def unique_header(names: Sequence[str]) -> list[str]:
    """Empty names become ``Unnamed: i``; repeats get ``.1``, ``.2`` ..."""
    out: list[str] = []
    seen: dict[str, int] = {}
    used: set[str] = set()
    for i, raw in enumerate(names):
        name = raw if raw != "" else f"Unnamed: {i}"
        if name in used:
            k = seen.get(name, 0)
            cand = f"{name}.{k + 1}"
            while cand in used:
                k += 1
                cand = f"{name}.{k + 1}"
            seen[name] = k + 1
            name = cand
        used.add(name)
        out.append(name)
    return out


def _header_names(spark: SparkSession, path: str, sep: str, multiline: bool) -> list[str]:
    """Parse the header record of the first file (one bounded record)."""
    lines = spark.read.option("lineSep", "\n").text(path).limit(1 if not multiline else 64).collect()
    buf = "\n".join(r.value for r in lines)
    reader = _csv.reader(_io.StringIO(buf), delimiter=sep, quotechar='"', doublequote=True)
    return next(reader)


def _infer_kind(values: Column) -> list[Column]:
    nn = values.isNotNull()
    is_int = full_match(values, INTEGER_PATTERN) & values.try_cast("long").isNotNull()
    is_num = full_match(values, DECIMAL_PATTERN)
    is_bool = values.isin(*TRUE_VALUES, *FALSE_VALUES)
    return [
        F.count_if(nn),
        F.count_if(nn & ~is_int),
        F.count_if(nn & ~is_num),
        F.count_if(nn & ~is_bool),
    ]


def infer_column_types(df: DataFrame) -> dict[str, str]:
    """Narrowest of bigint, double, boolean, string per string column.

    A column with no non-missing value is double, as a numeric reader would
    type an all-NaN column.
    """
    aggs = []
    for i, c in enumerate(df.columns):
        for j, a in enumerate(_infer_kind(F.col(f"`{c}`"))):
            aggs.append(a.alias(f"k{i}_{j}"))
    row = df.agg(*aggs).first()
    out = {}
    for i, c in enumerate(df.columns):
        nn, not_int, not_num, not_bool = (row[f"k{i}_{j}"] for j in range(4))
        if nn == 0:
            out[c] = "double"
        elif not_int == 0:
            out[c] = "bigint"
        elif not_num == 0:
            out[c] = "double"
        elif not_bool == 0:
            out[c] = "boolean"
        else:
            out[c] = "string"
    return out


def _typed(c: Column, kind: str) -> Column:
    if kind == "boolean":
        return F.when(c.isin(*TRUE_VALUES), F.lit(True)).when(c.isin(*FALSE_VALUES), F.lit(False))
    if kind == "string":
        return c
    return c.try_cast(kind)


def read_csv(spark: SparkSession, path: str, schema: T.StructType | str | None = None,
             na_values: Iterable[str] = DEFAULT_NA_VALUES, sep: str = ",",
             multiline: bool = False) -> DataFrame:
    """Headered CSV with missing-value tokens and per-column type inference.

    Quotes are ``"`` and doubled inside quoted values.  ``multiline`` allows
    quoted line breaks but makes each file a single split, so it is opt-in.
    With ``schema`` the inference pass is skipped and values are cast to it.
    """
    names = unique_header(_header_names(spark, path, sep, multiline))
    raw_schema = T.StructType([T.StructField(f"_c{i}", T.StringType()) for i in range(len(names))])
    raw = (spark.read.option("header", True).option("sep", sep).option("quote", '"')
           .option("escape", '"').option("multiLine", multiline).option("mode", "PERMISSIVE")
           .option("nullValue", "\u0000\u0000").option("emptyValue", "")
           .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
           .schema(raw_schema).csv(path))
    tokens = list(na_values)
    cleaned = raw.select(*[
        F.when(F.col(f"_c{i}").isin(*tokens), F.lit(None).cast("string"))
        .otherwise(F.col(f"_c{i}")).alias(n)
        for i, n in enumerate(names)
    ])
    if schema is not None:
        st = schema if isinstance(schema, T.StructType) else T.StructType.fromDDL(schema)
        return cleaned.select(*[
            _typed(F.col(f"`{f.name}`"), f.dataType.simpleString()).cast(f.dataType).alias(f.name)
            for f in st.fields
        ])
    kinds = infer_column_types(cleaned)
    return cleaned.select(*[_typed(F.col(f"`{n}`"), kinds[n]).alias(n) for n in names])


def read_json(spark: SparkSession, path: str, schema: T.StructType | str | None = None,
              lines: bool = True) -> DataFrame:
    """JSON Lines (or one JSON array per file when ``lines`` is False).

    With a schema no inference pass runs; omitted keys read as NULL.
    """
    reader = spark.read.option("multiLine", not lines).option("mode", "PERMISSIVE")
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


def write_processed(df: DataFrame, path: str, partition_by: Sequence[str] = (),
                    mode: str = "overwrite") -> DataFrame:
    """Store a processed table as Parquet, replacing what was there, and read it back.

    Partition columns come back with their original types.  Overwrite of a
    partitioned table replaces the whole table (static overwrite), so a
    rerun never leaves rows from an earlier run.
    """
    spark = df.sparkSession
    w = df.write.mode(mode).option("partitionOverwriteMode", "static")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
    return spark.read.schema(df.schema).parquet(path).select(*df.columns)
