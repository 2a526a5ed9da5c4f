"""Declarative field rules for validating form records held in tables.

A rule pairs a field with a predicate on its value.  Every rule sits behind
the same blank gate: a blank value fails a required field with code
``required`` and passes an optional one; a non-blank value that fails the
predicate gets ``invalid``.  A field therefore carries at most one code.

Rules compile to ordinary Spark ``Column`` expressions, so a whole rule set
runs as one projection over a scan: no shuffle and no Python per row.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass, field as _field
from typing import Callable, Optional, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from opsframe.functions.numbers import DECIMAL_PATTERN, is_whole, parse_decimal
from opsframe.functions.text import (
    JS_DOT,
    WS_CLASS,
    as_utf16_units,
    full_match,
    is_blank,
    js_trim,
    utf16_length,
)
from opsframe.functions.time import utc_date

REQUIRED = "required"
INVALID = "invalid"

Predicate = Callable[[Column], Column]


@dataclass(frozen=True)
class Rule:
    """One field check.

    ``predicate`` gets the raw field column and returns a boolean column
    that is true when a non-blank value is acceptable.  ``blank`` decides
    what counts as empty for this field.  ``value_type`` names the kind of
    input the rule expects (``text``, ``flag`` or ``choices``) so that the
    same rule can be applied to a text edit of the field.
    """

    field: str
    predicate: Optional[Predicate]
    required: bool = True
    blank: Callable[[Column], Column] = is_blank
    message: str = ""
    value_type: str = "text"
    extra_inputs: Sequence[str] = _field(default_factory=tuple)

    def code(self, value: Column) -> Column:
        """``required`` / ``invalid`` / NULL for one value of the field."""
        blank = self.blank(value)
        if self.predicate is None:
            ok = F.lit(True)
        else:
            ok = F.coalesce(self.predicate(value), F.lit(False))
        gate = F.when(blank, F.lit(REQUIRED) if self.required else F.lit(None).cast("string"))
        return gate.when(~ok, F.lit(INVALID)).otherwise(F.lit(None).cast("string"))

    def with_message(self, message: str) -> "Rule":
        return Rule(self.field, self.predicate, self.required, self.blank, message,
                    self.value_type, self.extra_inputs)


def check_required(field: str, required: bool = True) -> Rule:
    """The blank gate alone: blank fails a required field, passes an optional one."""
    return Rule(field, None, required, message="This field is required")


def check_pattern(field: str, pattern: str, required: bool = True) -> Rule:
    """Trimmed value must wholly match a Java regex.

    Astral characters are expanded to two units first, so repetition
    counts behave as they do on UTF-16 text.
    """
    return Rule(field, lambda c: full_match(as_utf16_units(js_trim(c)), pattern), required,
                message="Invalid format")


def check_prefix_pattern(field: str, pattern: str, required: bool = True) -> Rule:
    """Trimmed value must start with a match of ``pattern``; the rest is free."""
    return Rule(field, lambda c: as_utf16_units(js_trim(c)).rlike("^(?:" + pattern + ")"),
                required, message="Invalid format")


def check_min_length(field: str, n: int, required: bool = True) -> Rule:
    """Trimmed value is at least ``n`` UTF-16 units long."""
    return Rule(field, lambda c: utf16_length(js_trim(c)) >= F.lit(n), required,
                message=f"At least {n} characters")


def check_one_of(field: str, values: Sequence[str], required: bool = True) -> Rule:
    """Exact, untrimmed, case-sensitive membership."""
    vals = list(values)
    return Rule(field, lambda c: c.isin(vals), required, message="Choose a listed option")


def check_integer_range(field: str, lo: float, hi: float, required: bool = True) -> Rule:
    """Plain decimal text whose value is a whole number in ``[lo, hi]``."""

    def pred(c: Column) -> Column:
        x = parse_decimal(js_trim(c))
        return x.between(F.lit(float(lo)), F.lit(float(hi))) & is_whole(x)

    return Rule(field, pred, required, message=f"Whole number from {lo} to {hi}")


def check_number_range(field: str, lo: float, hi: float, required: bool = True) -> Rule:
    """Plain decimal text whose finite value lies in ``[lo, hi]``."""

    def pred(c: Column) -> Column:
        x = parse_decimal(js_trim(c))
        return (~F.isnan(x)) & x.between(F.lit(float(lo)), F.lit(float(hi)))

    return Rule(field, pred, required, message=f"Number from {lo} to {hi}")


def _as_of_column(as_of) -> Column:
    if isinstance(as_of, Column):
        return as_of
    if isinstance(as_of, (_dt.date, str)):
        return F.lit(str(as_of)).cast("date")
    raise TypeError("as_of must be a date, ISO text or a Column")


def check_not_before(field: str, as_of, required: bool = True) -> Rule:
    """A real ``yyyy-MM-dd`` date on or after ``as_of`` (a date or a date Column)."""
    limit = _as_of_column(as_of)

    def pred(c: Column) -> Column:
        t = js_trim(c)
        d = F.try_to_date(t, "yyyy-MM-dd")
        return full_match(t, r"[0-9]{4}-[0-9]{2}-[0-9]{2}") & (d >= limit)

    extra = ("submitted_at",) if isinstance(as_of, Column) else ()
    return Rule(field, pred, required, message="Date must not be in the past",
                extra_inputs=extra)


def check_accepted(field: str) -> Rule:
    """A consent flag that must be true; anything else reports ``required``."""
    return Rule(field, lambda c: F.lit(True), True,
                blank=lambda c: ~F.coalesce(c.cast("boolean"), F.lit(False)),
                message="Consent is required", value_type="flag")


def check_any_selected(field: str) -> Rule:
    """A multi-select with at least one value; values themselves are not checked."""
    return Rule(field, lambda c: F.lit(True), True,
                blank=lambda c: F.coalesce(F.size(c), F.lit(0)) <= F.lit(0),
                message="Select at least one option", value_type="choices")


# The prospective-client form, in form order.  Field names are the form's
# own; patterns are those of its client-side checks.
NAME_PATTERN = r"[A-Za-z\u00C0-\u00FF" + WS_CLASS + r"'\-]{3,}"
EMAIL_PATTERN = r"[^" + WS_CLASS + r"@]+@[^" + WS_CLASS + r"@]+\.[^" + WS_CLASS + r"@]{2,}"
PHONE_PATTERN = r"\+?[0-9" + WS_CLASS + r"()\-]{7,20}"
URL_PATTERN = r"https?://" + JS_DOT + r"+\." + JS_DOT + r"+"
COUNTRIES = ("US", "ES", "BOTH")
PRIORITIES = ("alta", "media", "baja")

FORM_ORDER = (
    "fullName", "jobTitle", "email", "phone", "companyName", "country",
    "warehouseCount", "website", "monthlyShipments", "returnsRate",
    "goLiveDate", "priority", "mainPain", "privacyAccepted", "services",
)

# Decimal text accepted by the number rules, re-exported for callers.
NUMBER_PATTERN = DECIMAL_PATTERN


def application_rules(as_of=None) -> list[Rule]:
    """The fifteen-field application rule set, in evaluation order.

    ``as_of`` is the first acceptable go-live day; by default each record's
    own submission day (UTC date of ``submitted_at``).
    """
    if as_of is None:
        as_of = utc_date(F.col("submitted_at"))
    return [
        check_pattern("fullName", NAME_PATTERN),
        check_min_length("jobTitle", 2),
        check_pattern("email", EMAIL_PATTERN),
        check_pattern("phone", PHONE_PATTERN),
        check_min_length("companyName", 2),
        check_one_of("country", COUNTRIES),
        check_integer_range("warehouseCount", 1, 50),
        check_prefix_pattern("website", URL_PATTERN, required=False),
        check_number_range("monthlyShipments", 100, 2_000_000),
        check_number_range("returnsRate", 0, 100),
        check_not_before("goLiveDate", as_of),
        check_one_of("priority", PRIORITIES),
        check_min_length("mainPain", 20),
        check_accepted("privacyAccepted"),
        check_any_selected("services"),
    ]
