"""Number parsing for text typed into forms and exported files."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from opsframe.functions.text import full_match

# A plain decimal: optional sign, digits with an optional fraction or a
# leading dot, optional exponent.  Hex, separators, NaN, Infinity and
# type suffixes such as 1d or 1f are not numbers here.
DECIMAL_PATTERN = r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"
INTEGER_PATTERN = r"[+-]?[0-9]+"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_decimal(c) -> Column:
    """Double value of a plain decimal string, NULL for anything else."""
    c = _col(c)
    return F.when(full_match(c, DECIMAL_PATTERN), c.try_cast("double"))


def is_whole(x) -> Column:
    """True for a finite double without a fractional part."""
    x = _col(x)
    return (~F.isnan(x)) & (x == F.floor(x)) & (F.abs(x) != F.lit(float("inf")))


def ratio_pct(num, den) -> Column:
    """``num * 100 / den`` as a double, NULL when the denominator is 0 or NULL."""
    return F.try_divide(_col(num).cast("double") * F.lit(100.0), _col(den).cast("double"))


def nan_to_null(c) -> Column:
    """Treat a floating NaN as missing."""
    c = _col(c)
    return F.when(~F.isnan(c), c)
