"""Positional fields of comma-separated lines.

The landing format is not CSV: every comma separates fields, quotes have no
meaning and nothing is trimmed.  A line with c commas has c + 1 fields.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

LATITUDE_FIELD = 16
LONGITUDE_FIELD = 17
SEGMENT_FIELD = 18


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_fields(value: Column | str = "value", upto: int | None = None) -> Column:
    """All fields of a line (trailing empty fields kept).

    With ``upto`` = n, only fields 0..n-1 are cut out exactly and the rest of
    the line stays in element n, which avoids materialising long tails.
    """
    limit = -1 if upto is None else upto + 1
    return F.split(_col(value), ",", limit)


def field_count(value: Column | str = "value") -> Column:
    """Number of fields: commas + 1 (an empty line has one empty field)."""
    v = _col(value)
    return (F.octet_length(v) - F.octet_length(F.replace(v, F.lit(","), F.lit("")))) + F.lit(1)


def field_at(fields: Column, pos: int) -> Column:
    """Field ``pos`` (0-based) of a split array, null when the line is shorter."""
    return F.get(fields, pos)


def kept_field_count(value: Column | str = "value") -> Column:
    """Number of fields once trailing empty fields are dropped.

    A line made only of commas, or an empty line, has none.
    """
    stripped = F.rtrim(_col(value), F.lit(","))
    return F.when(stripped == "", F.lit(0)).otherwise(field_count(stripped))
