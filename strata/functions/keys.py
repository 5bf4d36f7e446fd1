"""Surrogate keys, change hashes and lenient casts.

All functions return native Column expressions, so they stay inside
whole-stage code generation and never call back into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Key of the unknown member that unresolved references point to.
UNKNOWN_KEY = "-1"

# Text accepted as a 32-bit integer: optional sign, then ASCII digits only.
# ``\z`` is the very end of the text, where ``$`` would also allow a line break.
_INT_PATTERN = r"^[+-]?[0-9]+\z"

# Text accepted as a decimal number, with or without an exponent.
_DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def surrogate_key(c: str | Column) -> Column:
    """Lower-case hex MD5 of the natural key exactly as given (no trimming)."""
    return F.md5(_col(c))


def hash_diff(cols: list[str | Column], trim: bool = True, sep: str = "|") -> Column:
    """MD5 over the values, each followed by ``sep``.

    Values are trimmed of U+0020 only when ``trim`` is set. ``concat`` is used
    rather than ``concat_ws`` so that a NULL input yields a NULL hash instead of
    silently skipping the value.
    """
    parts: list[Column] = []
    for c in cols:
        v = _col(c)
        parts.append(F.trim(v) if trim else v)
        parts.append(F.lit(sep))
    return F.md5(F.concat(*parts))


def cast_int(c: str | Column, trim: bool = True) -> Column:
    """Text to a 32-bit integer; anything else (junk, decimals, overflow) is NULL.

    With ``trim`` surrounding spaces are ignored; without it they make the
    value invalid, as in the typed CSV scan.
    """
    t = F.trim(_col(c)) if trim else _col(c)
    return F.when(t.rlike(_INT_PATTERN), t.try_cast("int"))


def cast_double(c: str | Column) -> Column:
    """Text to a double if it is written as a decimal number; suffixes, hexadecimal digits and words are NULL."""
    t = _col(c)
    return F.when(t.rlike(_DECIMAL_PATTERN), t.try_cast("double"))


def key_or_unknown(c: str | Column) -> Column:
    """Replace a missing key by the unknown member's key (a string literal)."""
    return F.coalesce(_col(c), F.lit(UNKNOWN_KEY))


def complete_date(c: str | Column) -> Column:
    """Year, year-month or full date text to a DATE, missing parts set to 01.

    The text is trimmed of U+0020 first. Year 0000, empty text, impossible
    calendar dates and any other shape give NULL.
    """
    t = F.trim(_col(c))
    full = (
        F.when(t.rlike(r"^[0-9]{4}\z"), F.concat(t, F.lit("-01-01")))
        .when(t.rlike(r"^[0-9]{4}-[0-9]{2}\z"), F.concat(t, F.lit("-01")))
        .when(t.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), t)
    )
    return F.when(~t.startswith("0000"), F.try_to_date(full, "yyyy-MM-dd"))
