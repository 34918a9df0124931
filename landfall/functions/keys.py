"""Integer key rules for record lines.

A record line's key is the text before its first comma (the whole line when
there is no comma).  Three rules decide whether a key is an integer:

* ``int64``: after mapping every Unicode decimal digit to its ASCII digit, the
  key is an optional sign followed by ASCII digits only, and its value fits in
  a signed 64-bit integer.  Leading zeros are fine; white space is not.
* ``int32``: the same, within the signed 32-bit range.
* ``unbounded``: the key, with surrounding Unicode white space removed, is an
  optional sign followed by one or more decimal digits of any script, of any
  length.

Every rule is a plain Spark expression, so it stays inside whole-stage code
generation.  ``try_cast`` keeps the rules independent of the session's ANSI
setting.
"""

from __future__ import annotations

import sys
import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

KINDS = ("int32", "int64", "unbounded")


def _non_ascii_decimal_digits() -> tuple[str, str]:
    """Every Unicode decimal digit (category Nd) outside 0-9, and its ASCII value."""
    src = []
    dst = []
    for code in range(sys.maxunicode + 1):
        ch = chr(code)
        if unicodedata.category(ch) == "Nd" and not "0" <= ch <= "9":
            src.append(ch)
            dst.append(str(unicodedata.digit(ch)))
    return "".join(src), "".join(dst)


DIGITS_FROM, DIGITS_TO = _non_ascii_decimal_digits()

# Unicode White_Space code points, as a regex character class usable by both
# Java regular expressions and RE2.
WHITE_SPACE_CLASS = (
    r"[\x{9}-\x{d}\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}"
    r"\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
)

ASCII_INTEGER = r"\A[+-]?[0-9]+\z"
ASCII_DIGITS = r"\A[0-9]+\z"
UNBOUNDED_INTEGER = r"\A" + WHITE_SPACE_CLASS + r"*[+-]?[0-9]+" + WHITE_SPACE_CLASS + r"*\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def key_text(value: Column | str = "value") -> Column:
    """The text before the first comma, or the whole line without one."""
    return F.substring_index(_col(value), ",", 1)


def ascii_digits(text: Column | str) -> Column:
    """Map every non-ASCII decimal digit to its ASCII digit; other text is unchanged.

    Keys are mostly ASCII already, so the translation only runs for keys that
    hold a non-ASCII character.
    """
    t = _col(text)
    return F.when(t.rlike(r"[^\x{0}-\x{7f}]"), F.translate(t, DIGITS_FROM, DIGITS_TO)).otherwise(t)


def parse_int64(text: Column | str) -> Column:
    """64-bit value of a key, or null when the key is not a valid 64-bit integer."""
    d = ascii_digits(text)
    return F.when(d.rlike(ASCII_INTEGER), d.try_cast("bigint"))


def parse_ascii_id(text: Column | str) -> Column:
    """64-bit value of a field made of ASCII digits only, else null (no sign, no spaces)."""
    t = _col(text)
    return F.when(t.rlike(ASCII_DIGITS), t.try_cast("bigint"))


def is_int64(text: Column | str) -> Column:
    return F.coalesce(parse_int64(text).isNotNull(), F.lit(False))


def is_int32(text: Column | str) -> Column:
    d = ascii_digits(text)
    return F.coalesce(d.rlike(ASCII_INTEGER) & d.try_cast("int").isNotNull(), F.lit(False))


def is_unbounded(text: Column | str) -> Column:
    return F.coalesce(ascii_digits(text).rlike(UNBOUNDED_INTEGER), F.lit(False))


def key_rule(kind: str, value: Column | str = "value") -> Column:
    """Boolean Column: does the line's key pass the ``kind`` rule."""
    k = key_text(value)
    if kind == "int64":
        return is_int64(k)
    if kind == "int32":
        return is_int32(k)
    if kind == "unbounded":
        return is_unbounded(k)
    raise ValueError(f"unknown key rule {kind!r}; expected one of {KINDS}")


def reject_reason(value: Column | str = "value") -> Column:
    """Why a line fails the 64-bit rule, or null when it passes.

    The first reason that applies: empty_line, empty_key, header (key is
    'record_id' in any case), whitespace (key starts or ends with white
    space), overflow (sign and digits outside the 64-bit range), not_integer.
    """
    v = _col(value)
    k = key_text(v)
    d = ascii_digits(k)
    edge_space = r"\A" + WHITE_SPACE_CLASS + r"|" + WHITE_SPACE_CLASS + r"\z"
    return (
        F.when(v == "", F.lit("empty_line"))
        .when(k == "", F.lit("empty_key"))
        .when(F.lower(k) == "record_id", F.lit("header"))
        .when(k.rlike(edge_space), F.lit("whitespace"))
        .when(d.rlike(ASCII_INTEGER) & d.try_cast("bigint").isNull(), F.lit("overflow"))
        .when(~d.rlike(ASCII_INTEGER), F.lit("not_integer"))
    )
