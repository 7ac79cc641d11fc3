"""Strict text-to-value parsing.

Spark's own casts are lenient in places (``' 5 '`` and ``'2013-1-1 0:0:0'``
both parse), so each parser first checks the text against the exact accepted
form and only then casts with ``try_cast``. Anything else becomes NULL:
empty text, ``NaN``, infinities, thousands separators, currency signs,
fractional or exponent text for integers, and malformed or impossible times.
All checks are built-in expressions, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted forms: an optional sign and decimal digits for integers; an optional
# sign, digits, an optional fraction and an optional exponent for decimals; and
# exactly "yyyy-MM-dd HH:mm:ss" for wall-clock times.
INTEGER_TEXT = r"^\s*[+-]?[0-9]+\s*$"
DECIMAL_TEXT = r"^\s*[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\s*$"
TIMESTAMP_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_int(c: Column | str) -> Column:
    """Integer text, surrounding white space ignored, within ``int`` range; else NULL.

    One anchored pattern check per value; the cast itself ignores the
    surrounding white space the pattern allows.
    """
    s = _col(c)
    return F.when(s.rlike(INTEGER_TEXT), s.try_cast("int"))


def parse_double(c: Column | str) -> Column:
    """Plain decimal text, surrounding white space ignored; NULL otherwise or if infinite."""
    s = _col(c)
    v = s.try_cast("double")
    return F.when(s.rlike(DECIMAL_TEXT) & (F.abs(v) < F.lit(float("inf"))), v)


def parse_timestamp(c: Column | str) -> Column:
    """Exactly ``yyyy-MM-dd HH:mm:ss`` naming a real calendar time, as ``timestamp_ntz``."""
    c = _col(c)
    return F.when(c.rlike(TIMESTAMP_TEXT), c.try_cast("timestamp_ntz"))
