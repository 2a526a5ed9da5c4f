"""Run field rules over whole tables.

``validate_table`` adds the per-record verdict with one projection, so it
keeps the input's partitioning and never shuffles.  The other functions
reshape that verdict: one row per failure, the first failing field, a
split into accepted and rejected records, and per-field failure counts.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from opsframe.functions.time import utc_date
from opsframe.operators.rules import FORM_ORDER, Rule, application_rules

ERROR_TYPE = "array<struct<field:string,code:string,message:string>>"


def _code_col(field: str) -> str:
    return f"__code_{field}"


def _check_fields(df: DataFrame, rules: Sequence[Rule], on_missing: str) -> list[Rule]:
    present = set(df.columns)
    kept = []
    for r in rules:
        if r.field in present:
            kept.append(r)
        elif on_missing == "raise":
            raise ValueError(f"rule for missing column {r.field!r}")
        elif on_missing != "skip":
            raise ValueError("on_missing must be 'raise' or 'skip'")
    return kept


def rule_codes(df: DataFrame, rules: Sequence[Rule], on_missing: str = "raise") -> DataFrame:
    """Add one ``__code_<field>`` column per rule (``required``/``invalid``/NULL)."""
    rules = _check_fields(df, rules, on_missing)
    return df.select("*", *[r.code(F.col(r.field)).alias(_code_col(r.field)) for r in rules])


def validate_table(df: DataFrame, rules: Sequence[Rule] | None = None,
                   on_missing: str = "raise") -> DataFrame:
    """Add ``errors``, ``n_errors`` and ``is_valid`` to every record.

    ``errors`` lists the failing fields in rule order as
    ``struct(field, code, message)``; every rule is evaluated (no short
    circuit across fields), and a field has at most one entry.
    """
    rules = _check_fields(df, rules if rules is not None else application_rules(), on_missing)
    coded = rule_codes(df, rules)
    entries = [
        F.struct(F.lit(r.field).alias("field"), F.col(_code_col(r.field)).alias("code"),
                 F.lit(r.message).alias("message"))
        for r in rules
    ]
    n_errors = sum(
        (F.when(F.col(_code_col(r.field)).isNotNull(), 1).otherwise(0) for r in rules),
        F.lit(0),
    ).cast("int")
    errors = F.filter(F.array(*entries), lambda e: e["code"].isNotNull()) if entries else \
        F.array().cast(ERROR_TYPE)
    out = coded.select(
        *df.columns,
        errors.alias("errors"),
        n_errors.alias("n_errors"),
    ).withColumn("is_valid", F.col("n_errors") == 0)
    return out


def violations(df: DataFrame, rules: Sequence[Rule] | None = None,
               id_col: str = "application_id") -> DataFrame:
    """One row per record and failing field: id, field, code, message."""
    checked = validate_table(df, rules)
    return checked.select(id_col, F.inline("errors"))


def first_invalid_field(df: DataFrame, rules: Sequence[Rule] | None = None,
                        id_col: str = "application_id",
                        never_focused: Sequence[str] = ("services",)) -> DataFrame:
    """Earliest failing field in rule order; fields in ``never_focused`` are skipped.

    A record whose only failures are skipped fields gets NULL although it
    is invalid, just as a form cannot focus a group of check boxes.
    """
    rules = list(rules if rules is not None else application_rules())
    coded = rule_codes(df, rules)
    first = F.lit(None).cast("string")
    for r in reversed(rules):
        if r.field in never_focused:
            continue
        first = F.when(F.col(_code_col(r.field)).isNotNull(), F.lit(r.field)).otherwise(first)
    return coded.select(id_col, first.alias("first_field"))


def split_valid(df: DataFrame, rules: Sequence[Rule] | None = None) -> tuple[DataFrame, DataFrame]:
    """Accepted and rejected records; rejected ones keep their ``errors``."""
    checked = validate_table(df, rules)
    accepted = checked.filter(F.col("is_valid")).drop("errors", "n_errors", "is_valid")
    rejected = checked.filter(~F.col("is_valid")).drop("is_valid")
    return accepted, rejected


def route_records(df: DataFrame, rules: Sequence[Rule] | None = None) -> DataFrame:
    """Every record once with ``outcome`` and ``errors`` as field names in rule order."""
    checked = validate_table(df, rules)
    return checked.select(
        *df.columns,
        F.when(F.col("is_valid"), F.lit("accepted")).otherwise(F.lit("rejected")).alias("outcome"),
        F.transform("errors", lambda e: e["field"]).alias("errors"),
    )


def failure_summary(df: DataFrame, rules: Sequence[Rule] | None = None,
                    id_col: str = "application_id") -> DataFrame:
    """Failures per field and code, with their share of all records.

    The record count comes from the same scan as the failures: one pass
    with a partial aggregate per task, then a tiny final aggregate.
    """
    rules = list(rules if rules is not None else application_rules())
    coded = rule_codes(df, rules)
    aggs = [F.count(F.lit(1)).alias("__rows")]
    for r in rules:
        c = F.col(_code_col(r.field))
        aggs.append(F.count_if(c == "required").alias(f"{r.field}\u0001required"))
        aggs.append(F.count_if(c == "invalid").alias(f"{r.field}\u0001invalid"))
    wide = coded.agg(*aggs)
    pairs = [c for c in wide.columns if c != "__rows"]
    long = wide.select(
        "__rows",
        F.explode(F.array(*[
            F.struct(F.lit(p.split("\u0001")[0]).alias("field"),
                     F.lit(p.split("\u0001")[1]).alias("code"),
                     F.col(f"`{p}`").alias("failures"))
            for p in pairs
        ])).alias("p"),
    )
    return long.filter(F.col("p.failures") > 0).select(
        F.col("p.field").alias("field"),
        F.col("p.code").alias("code"),
        F.col("p.failures").cast("long").alias("failures"),
        (F.col("p.failures") * F.lit(100.0) / F.col("__rows")).alias("share_pct"),
    )


def code_for_edit(field: Column, value: Column, rules: Sequence[Rule]) -> Column:
    """Rule result for a text ``value`` typed into form ``field``.

    Flags pass only for the text ``true``; multi-selects are comma separated
    and an empty text selects nothing.  Unknown fields get NULL.
    """
    null = F.lit(None).cast("string")
    expr = None
    for r in rules:
        if r.value_type == "flag":
            code = F.when(F.coalesce(value == F.lit("true"), F.lit(False)), null) \
                .otherwise(F.lit("required"))
        elif r.value_type == "choices":
            code = r.code(F.when(value.isNotNull() & (value != F.lit("")), F.split(value, ",")))
        else:
            code = r.code(value)
        hit = field == F.lit(r.field)
        expr = F.when(hit, code) if expr is None else expr.when(hit, code)
    return expr.otherwise(null) if expr is not None else null


def latest_field_state(edits: DataFrame, rules_for=application_rules) -> DataFrame:
    """Current value and rule result per record and field; the latest edit wins.

    The latest edit is the greatest ``ts``, ties broken by greater ``seq``.
    One hash aggregate picks it (partial per task, final per key), then the
    rule runs once per surviving key; exact repeats cannot change a max.
    ``rules_for(as_of)`` builds the rule set; dates are judged against the
    UTC day of the winning edit.
    """
    latest = edits.groupBy("application_id", "field").agg(
        F.max_by(F.struct("value", "ts"), F.struct("ts", "seq")).alias("w")
    )
    rules = rules_for(as_of=utc_date(F.col("w.ts")))
    return latest.select(
        "application_id", "field",
        F.col("w.value").alias("value"),
        code_for_edit(F.col("field"), F.col("w.value"), rules).alias("code"),
    )


FORM_FIELDS = FORM_ORDER
