"""Choosing the labelled rows that a classifier is fitted on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(key: Column) -> Column:
    """One document in four, by a checksum of its id; a null id is never held out."""
    return F.coalesce(F.crc32(key.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def sample_per_class(rows: DataFrame, label: str, key: str, size: int) -> DataFrame:
    """About ``size`` rows of each value of ``label``, chosen by a hash of ``key``, without a shuffle of the rows.

    Classes that have no more rows than that are taken whole.  The new column
    ``weight`` says how many rows of its class each one stands for.
    """
    counts = {r[label]: r["count"] for r in rows.groupBy(label).count().collect()}
    part = F.pmod(F.xxhash64(F.col(key).cast("string"), F.lit("sample")), F.lit(2**31)) / F.lit(2**31)
    chosen, weight = F.lit(False), F.lit(1.0)
    for value, total in counts.items():
        own = F.col(label) == F.lit(value)
        chosen |= own & (part < F.lit(size / total))
        weight = F.when(own, F.lit(max(1.0, total / size))).otherwise(weight)
    return rows.where(chosen).withColumn("weight", weight)
