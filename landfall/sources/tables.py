"""Line tables: the landing zone kept as one row per text line.

``record_lines`` and ``location_lines`` hold (path, line_no, value);
``landing_files`` lists the store; ``saved_centers`` holds centers of models
saved by earlier clustering runs.  Every reader takes the folder that holds
the tables as an argument.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def spread(df: DataFrame) -> DataFrame:
    """Give a scan of only a few splits one partition per core.

    A scan yields fewer partitions than the cluster has cores only when its
    input is a handful of splits, so the round-robin shuffle added here is
    bounded by that small input.  Large inputs already arrive as many splits
    and are returned untouched, without a shuffle.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def record_lines(spark: SparkSession, folder: str) -> DataFrame:
    return spread(read_table(spark, folder, "record_lines").select("path", "line_no", "value"))


def location_lines(spark: SparkSession, folder: str) -> DataFrame:
    return spread(read_table(spark, folder, "location_lines").select("path", "line_no", "value"))


def landing_files(spark: SparkSession, folder: str) -> DataFrame:
    """The store listing with exact duplicate rows removed (a path listed twice counts once)."""
    listing = read_table(spark, folder, "landing_files")
    return listing.select("path", "area", "size_bytes", "modified_at", "codec").dropDuplicates(["path"])


def saved_centers(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "saved_centers")


def file_name(path_col: str = "path"):
    """The text after the last '/' of a path."""
    return F.substring_index(F.col(path_col), "/", -1)


def is_readable_name(path_col: str = "path"):
    """Text readers skip objects whose name starts with '_' or '.'."""
    name = file_name(path_col)
    return ~(name.startswith("_") | name.startswith("."))
