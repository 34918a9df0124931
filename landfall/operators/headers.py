"""Header handling for location files.

A clustering run takes its header from line 0 of the smallest path and drops
every line equal to it, byte for byte.  These operators find that header and
show the files it does not fit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def first_lines(lines: DataFrame) -> DataFrame:
    """(path, first_line): line 0 of every path."""
    return lines.where(F.col("line_no") == 0).select("path", F.col("value").alias("first_line"))


def first_line_of_smallest_path(lines: DataFrame) -> DataFrame:
    """One row (path, value): line 0 of the smallest path; the query fails on empty input."""
    first = first_lines(lines).agg(F.min_by(F.struct("path", "first_line"), "path").alias("h"))
    missing = F.raise_error(F.lit("no input lines: cannot choose a header"))
    return first.select(
        F.when(F.col("h").isNull(), missing).otherwise(F.col("h.path")).alias("path"),
        F.col("h.first_line").alias("value"),
    )


def chosen_header(lines: DataFrame) -> str | None:
    """The header string a clustering run uses, or None when there are no lines."""
    row = first_lines(lines).agg(F.min_by("first_line", "path").alias("h")).collect()[0]
    return row.h


def drop_header_copies(lines: DataFrame, header: str | None) -> DataFrame:
    """Every line except exact copies of ``header``."""
    if header is None:
        return lines
    return lines.where(F.col("value") != F.lit(header))


def header_variants(lines: DataFrame, header: str | None) -> DataFrame:
    """Distinct first lines with how many files start with each and an example path.

    ``header`` is the chosen header (see :func:`chosen_header`); its row is
    marked ``is_chosen``.
    """
    by_line = first_lines(lines).groupBy("first_line").agg(
        F.count(F.lit(1)).alias("files"), F.min("path").alias("example_path")
    )
    return by_line.select(
        "first_line",
        "files",
        "example_path",
        F.coalesce(F.col("first_line") == F.lit(header), F.lit(False)).alias("is_chosen"),
    )


def files_missing_header(lines: DataFrame, header: str | None) -> DataFrame:
    """Paths whose line 0 differs from ``header``, with their header copies and line counts."""
    h = F.lit(header)
    per_path = lines.groupBy("path").agg(
        F.max(F.when(F.col("line_no") == 0, F.col("value"))).alias("first_line"),
        F.count(F.when(F.col("value") == h, 1)).alias("header_lines"),
        F.count(F.lit(1)).alias("lines"),
    )
    return per_path.where(F.col("first_line").isNotNull() & ~F.col("first_line").eqNullSafe(h)).select(
        "path", "first_line", "header_lines", "lines"
    )
