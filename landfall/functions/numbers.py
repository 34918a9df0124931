"""Decimal coordinate parsing.

A coordinate field is accepted when, after trimming white space, it is an
optional sign, digits with an optional fraction (or a fraction alone, ``.5``),
an optional exponent and at most one trailing ``d``, ``D``, ``f`` or ``F``.
``NaN``, ``Infinity``, hex and underscores are rejected.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from landfall.functions.keys import WHITE_SPACE_CLASS

DECIMAL_NUMBER = r"\A[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?[dDfF]?\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_white_space(text: Column | str) -> Column:
    """Remove leading and trailing Unicode white space."""
    pattern = r"\A" + WHITE_SPACE_CLASS + r"+|" + WHITE_SPACE_CLASS + r"+\z"
    return F.regexp_replace(_col(text), pattern, "")


def is_decimal_number(text: Column | str) -> Column:
    """True when the trimmed text is a decimal number; false for null."""
    return F.coalesce(trim_white_space(text).rlike(DECIMAL_NUMBER), F.lit(False))


def parse_decimal(text: Column | str) -> Column:
    """The value of a decimal number field, or null when it is not one."""
    t = trim_white_space(text)
    return F.when(t.rlike(DECIMAL_NUMBER), F.regexp_replace(t, r"[dDfF]\z", "").try_cast("double"))


def parse_decimal_strict(text: Column | str, what: str) -> Column:
    """Like :func:`parse_decimal` but a missing or malformed value fails the query."""
    value = parse_decimal(text)
    message = F.concat(F.lit(f"malformed {what}: "), F.coalesce(_col(text), F.lit("<missing>")))
    ok = value.isNotNull() & ~F.isnan(value) & (F.abs(value) != F.lit(float("inf")))
    return F.when(ok, value).otherwise(F.raise_error(message))
