"""Profiling and cleaning of raw tables.

The steps of a typical load-profile-clean script, made distributed:
column profiles are one wide aggregate (a partial aggregate per task, one
row at the end), deduplication is one hash aggregate over all columns, and
everything else is a projection or filter that Catalyst pushes into the
scan.  Missing means NULL, or NaN in floating columns.
"""

from __future__ import annotations

from typing import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_FLOAT_TYPES = (T.FloatType, T.DoubleType)


def _q(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _c(name: str) -> Column:
    return F.col(_q(name))


def is_missing(df: DataFrame, name: str) -> Column:
    """NULL, or NaN for floating columns."""
    c = _c(name)
    if isinstance(df.schema[name].dataType, _FLOAT_TYPES):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def profile_shape(df: DataFrame) -> DataFrame:
    """One row: ``n_rows`` (repeats included) and ``n_columns``."""
    return df.agg(F.count(F.lit(1)).alias("n_rows")).select(
        "n_rows", F.lit(len(df.columns)).cast("int").alias("n_columns"))


def non_missing_counts(df: DataFrame) -> DataFrame:
    """One wide row with the non-missing count of every column, in one pass."""
    if not df.columns:
        return df.agg(F.count(F.lit(1)).alias("__rows")).select()
    return df.agg(*[
        F.count_if(~is_missing(df, n)).alias(f"c{i}") for i, n in enumerate(df.columns)
    ])


def profile_columns(df: DataFrame) -> DataFrame:
    """Position (1-based), name, Spark type name and non-missing count per column."""
    wide = non_missing_counts(df)
    entries = [
        F.struct(F.lit(i + 1).alias("position"), F.lit(f.name).alias("name"),
                 F.lit(f.dataType.simpleString()).alias("type"),
                 F.col(f"c{i}").cast("long").alias("non_missing"))
        for i, f in enumerate(df.schema.fields)
    ]
    return wide.select(F.inline(F.array(*entries)))


def empty_columns(df: DataFrame) -> list[str]:
    """Names of columns whose values are all missing (all of them on zero rows).

    This is an action: the output schema of ``drop_empty_columns`` depends
    on the data, so the one-row profile is brought to the driver.
    """
    if not df.columns:
        return []
    counts = non_missing_counts(df).first()
    return [n for i, n in enumerate(df.columns) if not counts[f"c{i}"]]


def drop_empty_columns(df: DataFrame) -> DataFrame:
    """Remove every column in which all values are missing."""
    empty = set(empty_columns(df))
    return df.select(*[_c(n) for n in df.columns if n not in empty])


def drop_missing_rows(df: DataFrame, subset: Sequence[str]) -> DataFrame:
    """Remove rows missing any of the ``subset`` columns."""
    unknown = [s for s in subset if s not in df.columns]
    if unknown:
        raise ValueError(f"unknown columns {unknown}")
    if not subset:
        return df
    cond = None
    for s in subset:
        ok = ~is_missing(df, s)
        cond = ok if cond is None else cond & ok
    return df.filter(cond)


def _fits(dtype: T.DataType, value) -> bool:
    if isinstance(value, bool):
        return isinstance(dtype, T.BooleanType)
    if isinstance(value, int):
        return isinstance(dtype, (T.ByteType, T.ShortType, T.IntegerType, T.LongType,
                                  T.FloatType, T.DoubleType, T.DecimalType))
    if isinstance(value, float):
        return isinstance(dtype, (T.FloatType, T.DoubleType, T.DecimalType))
    if isinstance(value, str):
        return isinstance(dtype, T.StringType)
    return False


def fill_missing(df: DataFrame, values: Mapping[str, object]) -> DataFrame:
    """Replace missing values with a constant per column.

    Unlike ``na.fill``, a value that does not fit its column's type raises
    instead of being skipped silently.
    """
    for name, v in values.items():
        if name not in df.columns:
            raise ValueError(f"unknown column {name!r}")
        if not _fits(df.schema[name].dataType, v):
            raise TypeError(f"cannot fill {name!r} ({df.schema[name].dataType.simpleString()}) "
                            f"with {v!r}")
    out = []
    for n in df.columns:
        if n in values:
            dtype = df.schema[n].dataType
            out.append(F.when(is_missing(df, n), F.lit(values[n]).cast(dtype))
                       .otherwise(_c(n)).alias(n))
        else:
            out.append(_c(n))
    return df.select(*out)


def normalized_names(names: Iterable[str]) -> list[str]:
    """Strip, lower-case, each space to ``_``; later clashes get ``_2``, ``_3`` ..."""
    out: list[str] = []
    seen: set[str] = set()
    for raw in names:
        base = raw.strip().lower().replace(" ", "_")
        name, k = base, 1
        while name in seen:
            k += 1
            name = f"{base}_{k}"
        seen.add(name)
        out.append(name)
    return out


def normalize_column_names(df: DataFrame) -> DataFrame:
    """Rename columns uniformly; values and rows are unchanged."""
    return df.toDF(*normalized_names(df.columns))


def drop_duplicate_rows(df: DataFrame, order_col: str | None = None) -> DataFrame:
    """Keep one copy of each fully equal row (NULL equals NULL, NaN equals NaN).

    With ``order_col`` the copy with the smallest value of that column is
    kept, i.e. rows equal in every other column count as repeats.  Both are
    one hash aggregate with map-side combining, so a heavily repeated row
    is collapsed inside each task before the shuffle.
    """
    if order_col is None:
        return df.dropDuplicates()
    others = [c for c in df.columns if c != order_col]
    return df.groupBy(*[_c(c) for c in others]).agg(F.min(_c(order_col)).alias(order_col)) \
        .select(*[_c(c) for c in df.columns])


def count_duplicates(df: DataFrame) -> DataFrame:
    """Rows before and after removing full-row repeats, and their difference."""
    groups = df.groupBy(*[_c(c) for c in df.columns]).agg(F.count(F.lit(1)).alias("__n"))
    return groups.agg(
        F.coalesce(F.sum("__n"), F.lit(0)).cast("long").alias("rows_before"),
        F.count(F.lit(1)).cast("long").alias("rows_after"),
    ).withColumn("rows_dropped", F.col("rows_before") - F.col("rows_after"))


def head(df: DataFrame, order_by: Sequence, n: int = 5) -> DataFrame:
    """First ``n`` rows in the given order (a distributed top-k)."""
    return df.orderBy(*order_by).limit(n)


def clean_table(df: DataFrame, required: Sequence[str] = (), fill: Mapping[str, object] | None = None,
                ) -> DataFrame:
    """Default cleaning, in order: drop empty columns, drop rows missing
    ``required`` columns, fill, normalise names, drop full-row repeats.

    ``required`` and ``fill`` use the raw names; naming a column that was
    dropped as empty is an error.  Filling comes before deduplication.
    """
    return _clean_steps(df, required, fill)[-1]


def _clean_steps(df: DataFrame, required: Sequence[str], fill: Mapping[str, object] | None):
    no_empty = drop_empty_columns(df)
    for name in list(required) + list((fill or {}).keys()):
        if name not in no_empty.columns:
            raise ValueError(f"column {name!r} is missing or was dropped as empty")
    kept = drop_missing_rows(no_empty, required) if required else no_empty
    filled = fill_missing(kept, fill) if fill else kept
    renamed = normalize_column_names(filled)
    return no_empty, renamed, drop_duplicate_rows(renamed)


def cleaning_report(df: DataFrame, required: Sequence[str] = (),
                    fill: Mapping[str, object] | None = None) -> DataFrame:
    """One row of diagnostics for ``clean_table`` over ``df``.

    ``rows_in``, ``cols_in``, ``cols_after_empty_drop``, ``final_columns``,
    ``rows_dropped_duplicates``, ``rows_out`` and ``cols_out``.  The input
    count and the duplicate counts are two one-row aggregates, merged by a
    union and a final one-row aggregate.
    """
    no_empty, renamed, _ = _clean_steps(df, required, fill)
    null = F.lit(None).cast("long")
    rows_in = df.agg(F.count(F.lit(1)).cast("long").alias("rows_in")).select(
        "rows_in", null.alias("rows_after"), null.alias("rows_dropped"))
    dups = count_duplicates(renamed).select(null.alias("rows_in"), "rows_after", "rows_dropped")
    report = rows_in.unionByName(dups).agg(*[F.max(c).alias(c) for c in
                                             ("rows_in", "rows_after", "rows_dropped")])
    final = list(renamed.columns)
    return report.select(
        F.col("rows_in").cast("long").alias("rows_in"),
        F.lit(len(df.columns)).cast("int").alias("cols_in"),
        F.lit(len(no_empty.columns)).cast("int").alias("cols_after_empty_drop"),
        F.array(*[F.lit(n) for n in final]).cast("array<string>").alias("final_columns"),
        F.col("rows_dropped").cast("long").alias("rows_dropped_duplicates"),
        F.col("rows_after").cast("long").alias("rows_out"),
        F.lit(len(final)).cast("int").alias("cols_out"),
    )
