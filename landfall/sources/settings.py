"""Session settings that hold for one step."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


@contextmanager
def setting(spark: SparkSession, name: str, value: int | str) -> Iterator[None]:
    """Set ``name`` to ``value`` while the block runs, and then back.

    Other queries of the session see it meanwhile, so use it only for settings
    that leave results alone.
    """
    before = spark.conf.get(name, None)
    spark.conf.set(name, str(value))
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, before)
