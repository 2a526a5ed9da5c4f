"""Text helpers that follow web-form semantics on Spark columns.

Form input is judged the way a browser judges it: white space is the
ECMAScript set (which includes NBSP and the byte-order mark), and lengths
are counted in UTF-16 code units.  Spark's own ``trim`` only strips ASCII
spaces and counts code points, so these helpers spell the rules out with
built-in expressions that stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ECMAScript white space and line terminators: TAB, LF, VT, FF, CR, SPACE,
# NBSP, OGHAM SPACE MARK, EN QUAD .. HAIR SPACE, LINE SEPARATOR,
# PARAGRAPH SEPARATOR, NARROW NBSP, MEDIUM MATHEMATICAL SPACE,
# IDEOGRAPHIC SPACE and ZERO WIDTH NO-BREAK SPACE (BOM).
WS_CHARS = (
    "\t\n\u000b\u000c\r\u0020\u00a0\u1680"
    + "".join(chr(c) for c in range(0x2000, 0x200B))
    + "\u2028\u2029\u202f\u205f\u3000\ufeff"
)

# The same set as a Java regex character-class body.
WS_CLASS = (
    r"\t\n\x0B\f\r\x20\u00A0\u1680\u2000-\u200A"
    r"\u2028\u2029\u202F\u205F\u3000\uFEFF"
)

# ECMAScript "." : anything but LF, CR, LINE SEPARATOR, PARAGRAPH SEPARATOR.
JS_DOT = r"[^\n\r\u2028\u2029]"

# Characters outside the Basic Multilingual Plane (two UTF-16 units each).
_ASTRAL = r"[\x{10000}-\x{10FFFF}]"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def js_trim(c) -> Column:
    """Strip leading and trailing ECMAScript white space."""
    return F.btrim(_col(c), F.lit(WS_CHARS))


def is_blank(c) -> Column:
    """True when the value is NULL or holds only white space."""
    c = _col(c)
    return c.isNull() | (js_trim(c) == F.lit(""))


def as_utf16_units(c) -> Column:
    """Replace each astral character by two placeholders.

    After this, code-point based functions (``length``, regex quantifiers)
    count what a UTF-16 string would count.
    """
    return F.regexp_replace(_col(c), _ASTRAL, "\ufffd\ufffd")


def utf16_length(c) -> Column:
    """Length in UTF-16 code units, as JavaScript's ``String.length``."""
    return F.length(as_utf16_units(c))


def full_match(c, pattern: str) -> Column:
    """True when the whole value matches ``pattern`` (Java regex syntax)."""
    return _col(c).rlike("^(?:" + pattern + r")\z")


def normalize_code(c) -> Column:
    """Canonical warehouse code: trimmed, upper case, '-' written as '/'."""
    return F.translate(F.upper(F.trim(_col(c))), "-", "/")


def clean_label(c) -> Column:
    """Category label as keyed: trimmed and lower case."""
    return F.lower(F.trim(_col(c)))


def clean_country(c) -> Column:
    """Country code as keyed: trimmed and upper case."""
    return F.upper(F.trim(_col(c)))
