"""Location lines to validated points.

``validate`` gives every line one status; ``points`` keeps the point lines
with their parsed coordinates.  Both are narrow projections over the lines,
so they pipeline with the scan and never shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landfall.functions.fields import LONGITUDE_FIELD
from landfall.functions.keys import parse_ascii_id
from landfall.functions.locations import (
    in_range,
    is_point,
    location_fields,
    location_status,
    parse_reported_at,
    quoted_fields,
    segment_of,
    with_coordinates,
)
from landfall.functions.numbers import parse_decimal


def _keep_points(df: DataFrame, keep: list[str], parsed: dict[str, Column], lat: str, lon: str) -> DataFrame:
    """Rows whose parsed coordinates form a point, with ``parsed`` columns added.

    The parsed values are bound once per row (a one-element array filtered
    by a lambda, then inlined); a plain filter on them would be pushed below
    the projection with every parse expression copied into the condition.
    """
    row = F.struct(*[c.alias(n) for n, c in parsed.items()])
    kept = F.filter(F.array(row), lambda r: is_point(r[lat], r[lon]))
    return df.select(*keep, F.inline(kept))


def points(lines: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """(path, line_no, lat, lon, *extra) for every point line, repeats included.

    ``extra`` names further columns of ``lines`` to carry along.
    """
    f = location_fields("value")
    parsed = {"lat": parse_decimal(F.get(f, 16)), "lon": parse_decimal(F.get(f, LONGITUDE_FIELD))}
    kept = _keep_points(lines, ["path", "line_no", *extra], parsed, "lat", "lon")
    return kept.select("path", "line_no", "lat", "lon", *extra)


def point_records(lines: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Point lines with the report fields parsed: report id, report time, status and segment.

    ``extra`` names further columns of ``lines`` to carry along.
    """
    f = F.col("_f")
    df = lines.select("path", "line_no", "value", *extra, location_fields("value").alias("_f"))
    parsed = {
        "report_id": parse_ascii_id(F.get(f, 0)),
        "reported_at": parse_reported_at(F.get(f, 1)),
        "status": F.lower(F.trim(F.get(f, 4))),
        "latitude": parse_decimal(F.get(f, 16)),
        "longitude": parse_decimal(F.get(f, LONGITUDE_FIELD)),
        "segment": segment_of(f),
    }
    return _keep_points(df, ["path", "line_no", "value", *extra], parsed, "latitude", "longitude")


def validate(lines: DataFrame, header_test) -> DataFrame:
    """Every line with its ``status``.

    ``header_test`` is a function from the value Column to a boolean Column
    that says which lines are headers.
    """
    df = with_coordinates(lines)
    status = location_status(
        F.col("value"), F.coalesce(header_test(F.col("value")), F.lit(False)), F.col("_nf"), F.col("lat"), F.col("lon"),
    )
    return df.withColumn("status", status).drop("_f", "_nf")


def exact_header(header: str | None):
    """Header test: the line equals ``header`` byte for byte."""
    return lambda v: v == F.lit(header) if header is not None else F.lit(False)


def header_prefix_test(prefix: str = "report_id,"):
    """Header test usable on a stream: the lower-cased line starts with ``prefix``."""
    return lambda v: F.lower(v).startswith(prefix)


def quality_by_file(validated: DataFrame) -> DataFrame:
    """Per path: lines and the count of each status."""
    s = F.col("status")
    return validated.groupBy("path").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(s == "point", 1)).alias("points"),
        F.count(F.when(s == "header", 1)).alias("headers"),
        F.count(F.when(s == "blank", 1)).alias("blank"),
        F.count(F.when(s == "short", 1)).alias("short"),
        F.count(F.when(s == "bad_number", 1)).alias("bad_number"),
        F.count(F.when(s == "out_of_range", 1)).alias("out_of_range"),
    )


def range_violations(lines: DataFrame) -> DataFrame:
    """Lines with numeric coordinates outside the valid ranges or exactly at 0,0."""
    f = location_fields("value")
    parsed = F.struct(parse_decimal(F.get(f, 16)).alias("lat"), parse_decimal(F.get(f, LONGITUDE_FIELD)).alias("lon"))

    def judged(r):
        lat, lon = r["lat"], r["lon"]
        problem = (
            F.when(~lat.between(-90.0, 90.0), F.lit("lat_range"))
            .when(~lon.between(-180.0, 180.0), F.lit("lon_range"))
            .when((lat == 0.0) & (lon == 0.0), F.lit("zero_zero"))
        )
        return F.struct(lat.alias("lat"), lon.alias("lon"), problem.alias("problem"))

    candidates = F.when(F.size(f) >= LONGITUDE_FIELD + 1, F.array(parsed))
    flagged = F.filter(F.transform(candidates, judged),
                       lambda r: r["lat"].isNotNull() & r["lon"].isNotNull() & r["problem"].isNotNull())
    return lines.select("path", "line_no", F.inline(flagged))


def field_positions(lines: DataFrame, positions=(0, 16, 17)) -> DataFrame:
    """Fields at the given positions as text; null when the line is too short."""
    f = location_fields("value")
    return lines.select("path", "line_no", *[F.get(f, p).alias(f"f{p}") for p in positions])


def repair(lines: DataFrame) -> DataFrame:
    """Lines that are no points, with ``repair``, ``latitude`` and ``longitude`` where they can be mended.

    A comma inside a quoted field shifts the fields after it: ``quoted_comma`` lines
    are points once quotes are respected.  ``swapped`` ones are points with
    latitude and longitude exchanged as well.  All three columns are null for
    lines that neither mends.
    """
    plain, quoted = location_fields("value"), quoted_fields("value")

    def pair(fields: Column) -> Column:
        return F.struct(parse_decimal(F.get(fields, 16)).alias("lat"), parse_decimal(F.get(fields, 17)).alias("lon"))

    def mended(read: Column) -> Column:
        a, b = read["lat"], read["lon"]
        kinds = ((is_point(a, b), "quoted_comma", a, b), (is_point(b, a), "swapped", b, a))
        found = F.lit(None).cast("struct<repair:string,latitude:double,longitude:double>")
        for fits, name, lat, lon in reversed(kinds):
            found = F.when(fits, F.struct(F.lit(name).alias("repair"), lat.alias("latitude"), lon.alias("longitude"))
                           ).otherwise(found)
        return found

    others = lines.select("path", "line_no", "value", F.inline(F.filter(
        F.array(pair(plain)), lambda read: ~is_point(read["lat"], read["lon"])))).drop("lat", "lon")
    return others.select("path", "line_no", "value", F.inline(F.transform(F.array(pair(quoted)), mended)))


def duplicate_reports(records: DataFrame) -> DataFrame:
    """Report ids on two or more point lines, telling exact resends from revisions."""
    with_id = records.where(F.col("report_id").isNotNull())
    return (
        with_id.groupBy("report_id")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.count_distinct("value").alias("distinct_values"),
            F.count_distinct("path").alias("paths"),
        )
        .where(F.col("lines") >= 2)
        .withColumn("resend_only", F.col("distinct_values") == 1)
    )


def latest_reports(records: DataFrame) -> DataFrame:
    """The latest version of every report: greatest reported_at, then path, then line_no."""
    usable = records.where(F.col("report_id").isNotNull() & F.col("reported_at").isNotNull())
    latest = usable.groupBy("report_id").agg(
        F.max(F.struct("reported_at", "path", "line_no", "status", "latitude", "longitude")).alias("m")
    )
    return latest.select(
        "report_id",
        F.col("m.reported_at").alias("reported_at"),
        F.col("m.status").alias("status"),
        F.col("m.latitude").alias("latitude"),
        F.col("m.longitude").alias("longitude"),
        F.col("m.path").alias("path"),
        F.col("m.line_no").alias("line_no"),
    )


__all__ = [
    "points",
    "point_records",
    "validate",
    "exact_header",
    "header_prefix_test",
    "quality_by_file",
    "range_violations",
    "field_positions",
    "duplicate_reports",
    "latest_reports",
    "in_range",
]
