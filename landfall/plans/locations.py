"""Queries over location lines: headers, validation, points and report versions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from landfall.functions.keys import parse_ascii_id
from landfall.functions.locations import location_fields, parse_reported_at
from landfall.operators import headers, merge, points, sketches
from landfall.plans import sql_parts as sql
from landfall.sources import scratch, tables


def first_line_of_input(spark: SparkSession, folder: str) -> DataFrame:
    """The header a clustering run would use: line 0 of the smallest location path."""
    return headers.first_line_of_smallest_path(tables.location_lines(spark, folder))


def drop_header_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Every location line except exact copies of the chosen header."""
    lines = tables.location_lines(spark, folder)
    return headers.drop_header_copies(lines, headers.chosen_header(lines))


def header_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct first lines of location files, how many files start with each, and the chosen one."""
    lines = tables.location_lines(spark, folder)
    return headers.header_variants(lines, headers.chosen_header(lines))


def files_missing_header(spark: SparkSession, folder: str) -> DataFrame:
    """Location files whose first line is not the chosen header."""
    lines = tables.location_lines(spark, folder)
    return headers.files_missing_header(lines, headers.chosen_header(lines))


def field_at_positions(spark: SparkSession, folder: str) -> DataFrame:
    """Fields 0, 16 and 17 of every location line as text."""
    return points.field_positions(tables.location_lines(spark, folder))


def extract_location_points(spark: SparkSession, folder: str) -> DataFrame:
    """(path, line_no, lat, lon) of every valid location line."""
    return points.points(tables.location_lines(spark, folder))


def validated_lines(spark: SparkSession, folder: str) -> DataFrame:
    lines = tables.location_lines(spark, folder)
    return points.validate(lines, points.exact_header(headers.chosen_header(lines)))


def checked_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every line parsed once and stored: path, line_no, status, lat, lon, and the value of those that are no points."""
    other = F.when(F.col("status") != "point", F.col("value")).alias("value")
    return scratch.written(validated_lines(spark, folder).select("path", "line_no", other, "status", "lat", "lon"), "checked-lines")


def validate_location_lines(spark: SparkSession, folder: str, quarantine: str | None = None) -> DataFrame:
    """One status per location line; non-point lines are written to a quarantine folder."""
    checked = checked_lines(spark, folder)
    quarantine = quarantine or scratch.new_folder(spark, "location-quarantine")
    checked.where(F.col("status") != "point").drop("lat", "lon").write.mode("errorifexists").partitionBy("status").parquet(quarantine)
    return checked.select("path", "line_no", "status")


def location_quality_by_file(spark: SparkSession, folder: str) -> DataFrame:
    """Per location file, lines by validation status."""
    return points.quality_by_file(validated_lines(spark, folder))


def coordinate_range_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Lines with numeric coordinates out of range or exactly at 0,0."""
    return points.range_violations(tables.location_lines(spark, folder))


def duplicate_location_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Report ids on several point lines, telling resends from revisions."""
    return points.duplicate_reports(points.point_records(tables.location_lines(spark, folder)))


def latest_location_reports(spark: SparkSession, folder: str, table_path: str | None = None) -> DataFrame:
    """Latest version of every report, upserted into a report table keyed by report id."""
    latest = points.latest_reports(points.point_records(tables.location_lines(spark, folder)))
    table_path = table_path or scratch.new_folder(spark, "latest-reports")
    return upsert_latest(spark, latest, table_path)


def upsert_latest(spark: SparkSession, batch: DataFrame, table_path: str) -> DataFrame:
    """Merge ``batch`` into the report table: per report_id the greatest (reported_at, path, line_no) wins.

    An older version never replaces a newer one, and merging batches in any
    order gives the same table.
    """
    return merge.upsert(spark, batch, table_path, "report_id", ["reported_at", "path", "line_no"],
                        ["status", "latitude", "longitude"]).select(
        "report_id", "reported_at", "status", "latitude", "longitude", "path", "line_no")


def location_points_table(spark: SparkSession, folder: str, table_path: str | None = None) -> DataFrame:
    """Every point line with report id, report time and segment parsed, written as a table.

    Lines that are not points go to ``<table>_quarantine`` with their status.
    """
    lines = tables.location_lines(spark, folder)
    recs = points.point_records(lines).select(
        "path", "line_no", "report_id", "reported_at", "latitude", "longitude", "segment")
    table_path = table_path or scratch.new_folder(spark, "location-points")
    recs.write.mode("errorifexists").parquet(table_path)
    checked = points.validate(lines, points.exact_header(headers.chosen_header(lines)))
    checked.where(F.col("status") != "point").select("path", "line_no", "value", "status").write.mode(
        "errorifexists").parquet(f"{table_path}_quarantine")
    return spark.read.parquet(table_path)


def approx_coordinate_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate 1st, 25th, 50th, 75th and 99th percentiles of latitude and longitude."""
    pts = points.points(tables.location_lines(spark, folder))
    return sketches.quantiles(pts, {"latitude": "lat", "longitude": "lon"})


def repair_location_lines(spark: SparkSession, folder: str, quarantine: str | None = None) -> DataFrame:
    """Points recovered from lines with a comma inside quotes or swapped coordinates.

    Lines that cannot be mended are written to a quarantine folder.
    """
    read = points.repair(tables.location_lines(spark, folder))
    read.where("repair IS NULL").select("path", "line_no", "value").write.parquet(
        quarantine or scratch.new_folder(spark, "beyond-repair"))
    return read.where("repair IS NOT NULL").drop("value")


def report_status_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """How many reports stood in each status at the end of every day, following revisions.

    A report's last version of a day counts from then until the day of its next
    one.  Adding these changes up per status gives the counts, so no report is
    repeated for the days between.
    """
    f = location_fields("value")
    versions = tables.location_lines(spark, folder).select(
        parse_ascii_id(F.get(f, 0)).alias("report_id"), parse_reported_at(F.get(f, 1)).alias("reported_at"),
        F.substring(F.get(f, 1), 1, 10).try_cast("date").alias("day"), "path", "line_no",
        F.lower(F.trim(F.get(f, 4))).alias("status")).where(
        "report_id IS NOT NULL AND reported_at IS NOT NULL AND status IS NOT NULL")
    last = versions.groupBy("report_id", "day").agg(
        F.max(F.struct("reported_at", "path", "line_no", "status")).getField("status").alias("status"))
    until = F.lead("day").over(Window.partitionBy("report_id").orderBy("day"))
    changes = last.withColumn("until", until).select("status", F.inline(F.array(
        F.struct(F.col("day"), F.lit(1).alias("change")), F.struct(F.col("until").alias("day"), F.lit(-1).alias("change")))))
    # From here on there are at most as many rows as days and statuses.
    daily = changes.where("day IS NOT NULL").groupBy("status", "day").agg(F.sum("change").alias("change"))
    by_status = Window.partitionBy("status").orderBy("day")
    end = versions.agg(F.max("day").alias("end"))
    steps = (daily.withColumn("reports", F.sum("change").over(by_status)).withColumn("next", F.lead("day").over(by_status))
             .join(F.broadcast(end)).where("reports > 0"))
    days = F.sequence("day", F.coalesce(F.date_sub("next", 1), "end"))
    return steps.select(F.explode(days).alias("day"), "status", "reports")


# --- Reference SQL (DuckDB, tables registered as views under their names) ---

FIRST_LINE_OF_INPUT_SQL = """
SELECT arg_min(path, path) AS path, arg_min(value, path) AS value FROM location_lines WHERE line_no = 0
"""

DROP_HEADER_COPIES_SQL = f"""
SELECT path, line_no, value FROM location_lines WHERE value IS DISTINCT FROM {sql.HEADER}
"""

HEADER_VARIANTS_SQL = f"""
SELECT value AS first_line, count(*) AS files, min(path) AS example_path,
       coalesce(value = {sql.HEADER}, false) AS is_chosen
FROM location_lines WHERE line_no = 0 GROUP BY value
"""

FILES_MISSING_HEADER_SQL = f"""
SELECT path, max(value) FILTER (WHERE line_no = 0) AS first_line,
       count(*) FILTER (WHERE value = {sql.HEADER}) AS header_lines, count(*) AS lines
FROM location_lines GROUP BY path
HAVING max(value) FILTER (WHERE line_no = 0) IS DISTINCT FROM {sql.HEADER}
   AND max(value) FILTER (WHERE line_no = 0) IS NOT NULL
"""

FIELD_AT_POSITIONS_SQL = f"""
SELECT path, line_no, {sql.field(0)} AS f0, {sql.field(16)} AS f16, {sql.field(17)} AS f17 FROM location_lines
"""

EXTRACT_LOCATION_POINTS_SQL = f"SELECT path, line_no, lat, lon FROM ({sql.POINTS})"

VALIDATE_LOCATION_LINES_SQL = f"""
SELECT path, line_no, {sql.status(f"value = {sql.HEADER}")} AS status FROM location_lines
"""

LOCATION_QUALITY_BY_FILE_SQL = f"""
SELECT path, count(*) AS lines,
       count(*) FILTER (WHERE status = 'point') AS points, count(*) FILTER (WHERE status = 'header') AS headers,
       count(*) FILTER (WHERE status = 'blank') AS blank, count(*) FILTER (WHERE status = 'short') AS short,
       count(*) FILTER (WHERE status = 'bad_number') AS bad_number,
       count(*) FILTER (WHERE status = 'out_of_range') AS out_of_range
FROM ({VALIDATE_LOCATION_LINES_SQL}) GROUP BY path
"""

COORDINATE_RANGE_VIOLATIONS_SQL = f"""
SELECT path, line_no, lat, lon,
       CASE WHEN NOT lat BETWEEN -90 AND 90 THEN 'lat_range'
            WHEN NOT lon BETWEEN -180 AND 180 THEN 'lon_range'
            WHEN lat = 0 AND lon = 0 THEN 'zero_zero' END AS problem
FROM (SELECT path, line_no, {sql.LAT} AS lat, {sql.LON} AS lon FROM location_lines WHERE {sql.N_FIELDS} >= 18)
WHERE lat IS NOT NULL AND lon IS NOT NULL
  AND (NOT lat BETWEEN -90 AND 90 OR NOT lon BETWEEN -180 AND 180 OR (lat = 0 AND lon = 0))
"""

DUPLICATE_LOCATION_REPORTS_SQL = f"""
SELECT report_id, count(*) AS lines, count(DISTINCT value) AS distinct_values, count(DISTINCT path) AS paths,
       count(DISTINCT value) = 1 AS resend_only
FROM ({sql.POINTS}) WHERE report_id IS NOT NULL GROUP BY report_id HAVING count(*) >= 2
"""

LATEST_LOCATION_REPORTS_SQL = f"""
SELECT report_id, arg_max(reported_at, (reported_at, path, line_no)) AS reported_at,
       arg_max(status, (reported_at, path, line_no)) AS status,
       arg_max(lat, (reported_at, path, line_no)) AS latitude,
       arg_max(lon, (reported_at, path, line_no)) AS longitude,
       arg_max(path, (reported_at, path, line_no)) AS path,
       arg_max(line_no, (reported_at, path, line_no)) AS line_no
FROM ({sql.POINTS}) WHERE report_id IS NOT NULL AND reported_at IS NOT NULL GROUP BY report_id
"""

LOCATION_POINTS_TABLE_SQL = f"""
SELECT path, line_no, report_id, reported_at, lat AS latitude, lon AS longitude, segment FROM ({sql.POINTS})
"""

# Streaming validation: no first file, so a header is a line starting with 'report_id,' in any case.
STREAM_VALIDATE_LOCATIONS_SQL = f"""
SELECT path, line_no, {sql.status("starts_with(lower(value), 'report_id,')")} AS status FROM location_lines
"""

REPORT_STATUS_BY_DAY_SQL = f"""
WITH v AS (
  SELECT {sql.ASCII_ID_0} AS report_id, {sql.REPORTED_AT} AS reported_at, path, line_no,
         lower(trim({sql.field(4)})) AS status
  FROM location_lines WHERE {sql.N_FIELDS} >= 5),
u AS (SELECT * FROM v WHERE report_id IS NOT NULL AND reported_at IS NOT NULL),
days AS (SELECT CAST(unnest(range(min(CAST(reported_at AS DATE)), max(CAST(reported_at AS DATE)) + INTERVAL 1 DAY,
                                  INTERVAL 1 DAY)) AS DATE) AS day FROM u),
held AS (
  SELECT day, report_id, arg_max(status, (reported_at, path, line_no)) AS status
  FROM days JOIN u ON CAST(reported_at AS DATE) <= day GROUP BY ALL)
SELECT day, status, count(*) AS reports FROM held GROUP BY ALL
"""
