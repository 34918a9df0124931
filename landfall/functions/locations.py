"""Validation of location lines and extraction of (latitude, longitude) points.

A point line has at least 18 comma-separated fields and its fields 16
(latitude) and 17 (longitude) are decimal numbers (see
:mod:`landfall.functions.numbers`) with latitude in [-90, 90] and longitude in
[-180, 180].  Every other line gets exactly one defect status.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from landfall.functions.fields import LATITUDE_FIELD, LONGITUDE_FIELD, SEGMENT_FIELD, split_fields
from landfall.functions.numbers import parse_decimal

STATUSES = ("header", "blank", "short", "bad_number", "out_of_range", "point")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def location_fields(value: Column | str = "value") -> Column:
    """Fields 0..18 cut out exactly; the remainder of a longer line stays in element 19."""
    return split_fields(value, upto=SEGMENT_FIELD + 1)


def in_range(lat: Column, lon: Column) -> Column:
    return lat.between(-90.0, 90.0) & lon.between(-180.0, 180.0)


def with_coordinates(df, value: str = "value", fields: str = "_f"):
    """Add ``_f`` (split fields), their number ``_nf``, and parsed ``lat`` and ``lon``."""
    f = F.col(fields)
    return (
        df.withColumn(fields, location_fields(value))
        .withColumn("_nf", F.size(f))
        .withColumn("lat", parse_decimal(F.get(f, LATITUDE_FIELD)))
        .withColumn("lon", parse_decimal(F.get(f, LONGITUDE_FIELD)))
    )


def is_point(lat: Column, lon: Column) -> Column:
    """True for parsed coordinates that are both present and within range."""
    return F.coalesce(lat.isNotNull() & lon.isNotNull() & in_range(lat, lon), F.lit(False))


def location_status(value: Column, is_header: Column, n_fields: Column, lat: Column, lon: Column) -> Column:
    """The first status that applies: header, blank, short, bad_number, out_of_range, point.

    ``lat`` and ``lon`` are parsed coordinates, null where the field is no number.
    """
    return (
        F.when(is_header, F.lit("header"))
        .when(value == "", F.lit("blank"))
        .when(n_fields < LONGITUDE_FIELD + 1, F.lit("short"))
        .when(lat.isNull() | lon.isNull(), F.lit("bad_number"))
        .when(~F.coalesce(in_range(lat, lon), F.lit(False)), F.lit("out_of_range"))
        .otherwise(F.lit("point"))
    )


def segment_of(fields: Column) -> Column:
    """Field 18 exactly as written, null when the line has no field 18."""
    return F.get(fields, SEGMENT_FIELD)


REPORTED_AT_FORM = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?Z\z"


def parse_reported_at(text: Column | str) -> Column:
    """UTC timestamp of a 'YYYY-MM-DDTHH:MM:SS[.ffffff]Z' field, else null."""
    t = _col(text)
    return F.when(t.rlike(REPORTED_AT_FORM), t.try_cast("timestamp"))


def day_of_path(path: Column | str = "path") -> Column:
    """The date in a path's 'dt=YYYY-MM-DD' folder, else null."""
    d = F.regexp_extract(_col(path), r"(?:\A|/)dt=([0-9]{4}-[0-9]{2}-[0-9]{2})(?:/|\z)", 1)
    return F.when(d != "", d.try_cast("date"))


def source_of_path(path: Column | str = "path") -> Column:
    """The landing folder a file came from: the path before its first 'dt=' folder,
    or the file's parent folder when it has no such folder."""
    p = _col(path)
    dated = F.regexp_extract(p, r"\A(.*?)/dt=[0-9]{4}-[0-9]{2}-[0-9]{2}(?:/|\z)", 1)
    return F.when(dated != "", dated).otherwise(F.regexp_extract(p, r"\A(.*)/[^/]*\z", 1))


QUOTED_FIELD = r'(?s),("[^"]*+(?:"(?!,|\z)[^"]*+)*+"|[^,]*)'
"""A field and the comma before it; one that starts with a quote runs to the next quote at a field's end."""


def quoted_fields(value: Column | str = "value") -> Column:
    """The fields of a line in which commas inside quotes do not separate; quotes are kept."""
    return F.regexp_extract_all(F.concat(F.lit(","), _col(value)), F.lit(QUOTED_FIELD), 1)
