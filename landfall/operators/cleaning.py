"""Record cleaning: keep lines whose key is an integer, and explain the rest.

All operators are narrow transformations (no shuffle) except the reports,
which aggregate with partial (map-side) aggregation before their shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.functions.fields import kept_field_count
from landfall.functions.keys import (
    is_int32,
    is_int64,
    is_unbounded,
    key_rule,
    key_text,
    parse_int64,
    reject_reason,
)


def keep_lines(df: DataFrame, kind: str = "int64", value: str = "value") -> DataFrame:
    """Rows whose line passes the ``kind`` key rule; rows are returned unchanged."""
    return df.where(key_rule(kind, value))


def with_record_key(df: DataFrame, value: str = "value") -> DataFrame:
    """Add ``key_text`` (exact text before the first comma) and ``record_key`` (64-bit or null)."""
    return df.withColumn("key_text", key_text(value)).withColumn("record_key", parse_int64(F.col("key_text")))


def valid_keys(df: DataFrame) -> DataFrame:
    """(record_key) for every line whose key is a valid 64-bit integer, repeats kept."""
    return df.select(parse_int64(key_text("value")).alias("record_key")).where(F.col("record_key").isNotNull())


def parse_record_keys(lines: DataFrame) -> DataFrame:
    return with_record_key(lines).select("path", "line_no", "key_text", "record_key")


def classify_keys(lines: DataFrame) -> DataFrame:
    """Per line, whether the 32-bit, 64-bit and unbounded rules keep it."""
    k = key_text("value")
    return lines.select(
        "path",
        "line_no",
        is_int32(k).alias("keep_int32"),
        is_int64(k).alias("keep_int64"),
        is_unbounded(k).alias("keep_unbounded"),
    )


def key_rule_disagreements(lines: DataFrame) -> DataFrame:
    """Lines per combination of the three rules, with distinct keys and the smallest key."""
    k = key_text("value")
    flagged = lines.select(
        k.alias("key"),
        is_int32(k).alias("keep_int32"),
        is_int64(k).alias("keep_int64"),
        is_unbounded(k).alias("keep_unbounded"),
    )
    return flagged.groupBy("keep_int32", "keep_int64", "keep_unbounded").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("key").alias("distinct_keys"),
        F.min("key").alias("example_key"),
    )


def rule_changes_by_file(lines: DataFrame) -> DataFrame:
    """Per path: lines whose outcome changes when moving between the key rules.

    Every line the 32-bit rule keeps is kept by the 64-bit rule, and every
    line that one keeps is kept by the unbounded rule, so moving to a wider
    rule only gains lines: ``gained_by_int64`` are kept by the 64-bit rule and
    dropped by the 32-bit one, ``gained_by_unbounded`` are kept only by the
    unbounded rule. The example keys are the smallest such key texts. Sizes a
    rule migration file by file, with one partial + final aggregation on path.
    """
    k = key_text("value")
    flagged = lines.select(
        "path",
        k.alias("key"),
        is_int32(k).alias("keep_int32"),
        is_int64(k).alias("keep_int64"),
        is_unbounded(k).alias("keep_unbounded"),
    )
    gained_int64 = F.col("keep_int64") & ~F.col("keep_int32")
    gained_unbounded = F.col("keep_unbounded") & ~F.col("keep_int64")
    return flagged.groupBy("path").agg(
        F.count(F.lit(1)).alias("lines_read"),
        F.count(F.when(F.col("keep_int32"), 1)).alias("kept_int32"),
        F.count(F.when(F.col("keep_int64"), 1)).alias("kept_int64"),
        F.count(F.when(F.col("keep_unbounded"), 1)).alias("kept_unbounded"),
        F.count(F.when(gained_int64, 1)).alias("gained_by_int64"),
        F.count(F.when(gained_unbounded, 1)).alias("gained_by_unbounded"),
        F.min(F.when(gained_int64, F.col("key"))).alias("example_int64_key"),
        F.min(F.when(gained_unbounded, F.col("key"))).alias("example_unbounded_key"),
    )


def with_quarantine_reason(lines: DataFrame) -> DataFrame:
    """Every line with ``kept`` and the ``reason`` it fails the 64-bit rule (null when kept)."""
    reason = reject_reason("value")
    return lines.withColumn("reason", reason).withColumn("kept", F.col("reason").isNull())


def cleaning_report_by_file(lines: DataFrame) -> DataFrame:
    """Per path: lines read, kept and dropped by the 64-bit rule, blank and header lines."""
    k = key_text("value")
    return (
        lines.select(
            "path",
            is_int64(k).cast("int").alias("kept"),
            (F.col("value") == "").cast("int").alias("blank"),
            (k == "record_id").cast("int").alias("header"),
        )
        .groupBy("path")
        .agg(
            F.count(F.lit(1)).alias("lines_read"),
            F.sum("kept").cast("bigint").alias("lines_kept"),
            F.sum("blank").cast("bigint").alias("blank_lines"),
            F.sum("header").cast("bigint").alias("header_lines"),
        )
        .select(
            "path",
            "lines_read",
            "lines_kept",
            (F.col("lines_read") - F.col("lines_kept")).alias("lines_dropped"),
            "blank_lines",
            "header_lines",
        )
    )


def dedup_kept_lines(lines: DataFrame) -> DataFrame:
    """Each distinct kept line once, with its copy count and first (path, line_no)."""
    kept = keep_lines(lines, "int64")
    return kept.groupBy("value").agg(
        F.count(F.lit(1)).alias("copies"),
        F.min(F.struct("path", "line_no")).alias("first"),
    ).select("value", "copies", F.col("first.path").alias("first_path"), F.col("first.line_no").alias("first_line_no"))


def split_record_fields(lines: DataFrame) -> DataFrame:
    """One row per comma-separated field, with its position and whether it is a trailing empty field.

    The kept fields are counted before the line is exploded: beside ``posexplode`` that would run again for every field.
    """
    return (
        lines.select("path", "line_no", "value", kept_field_count("value").alias("_kept"))
        .select("path", "line_no", "_kept", F.posexplode(F.split("value", ",", -1)).alias("pos", "field"))
        .select("path", "line_no", F.col("pos").cast("int").alias("pos"), "field",
                (F.col("pos") >= F.col("_kept")).alias("trailing"))
    )


__all__ = [
    "keep_lines",
    "with_record_key",
    "valid_keys",
    "parse_record_keys",
    "classify_keys",
    "key_rule_disagreements",
    "with_quarantine_reason",
    "cleaning_report_by_file",
    "dedup_kept_lines",
    "split_record_fields",
]
