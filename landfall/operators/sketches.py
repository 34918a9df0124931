"""Approximate summaries that stay cheap at any scale.

* distinct keys: HyperLogLog++ (``approx_count_distinct``), one pass, a few
  KB of state per task.
* distinct keys of any range of days: one HyperLogLog sketch per file, stored and
  merged on demand, so lines are read only once.
* heavy keys: a frequent-items sketch (``approx_top_k``), one pass, with a
  table of fixed size per task.
* quantiles: Greenwald-Khanna summaries (``percentile_approx``) of a few
  thousand values per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from landfall.functions.locations import day_of_path
from landfall.operators import merge

SKETCH_BITS = 14  # 2**14 registers of one byte: a standard error of 0.8 %


def approx_distinct(keys: DataFrame, col: str = "record_key", rsd: float = 0.01) -> DataFrame:
    """One row: exact non-null count and an HLL++ estimate of distinct values."""
    counted = keys.agg(
        F.count(col).alias("valid_lines"),
        F.approx_count_distinct(col, rsd).cast("double").alias("_estimate"),
    )
    # there are never more distinct values than rows
    return counted.select("valid_lines", F.least("_estimate", F.col("valid_lines").cast("double"))
                          .alias("distinct_keys_estimate"))


def store_file_sketches(spark: SparkSession, keys: DataFrame, table_path: str) -> DataFrame:
    """Sketch the files in ``keys`` (path, record_key), in place of what the table holds of them; returns the table.

    ``keys`` has every line of those files, with a null key where it is not valid, so a file
    that lost all its valid lines loses its old sketch too.  Files not in ``keys`` stay as they are.
    """
    fresh = keys.groupBy("path").agg(
        F.count("record_key").alias("valid_lines"), F.hll_sketch_agg("record_key", SKETCH_BITS).alias("keys"))
    version = F.lit(merge.current_version(spark, table_path)[0] + 1)
    return merge.upsert(spark, fresh.withColumn("version", version), table_path, "path", ["version"], ["valid_lines", "keys"])


def distinct_by_day_range(sketches: DataFrame) -> DataFrame:
    """Lines and estimated distinct keys for every range between two landing days that have valid lines.

    A range grows day by day from its first day, so each step merges one more day's sketch.
    """
    days = (sketches.where("valid_lines > 0").groupBy(day_of_path("path").alias("last_day"))
            .agg(F.sum("valid_lines").alias("lines"), F.hll_union_agg("keys").alias("keys"))
            .where("last_day IS NOT NULL").checkpoint())
    starts = F.array(*[F.lit(r.last_day) for r in days.select("last_day").collect()]).cast("array<date>")
    ranges = days.select(F.explode(F.filter(starts, lambda d: d <= F.col("last_day"))).alias("first_day"), "*")
    so_far = Window.partitionBy("first_day").orderBy("last_day").rowsBetween(Window.unboundedPreceding, 0)
    grown = ranges.select("first_day", "last_day", F.sum("lines").over(so_far).alias("valid_lines"),
                          F.hll_sketch_estimate(F.hll_union_agg("keys").over(so_far)).alias("estimate"))
    return grown.select("first_day", "last_day", "valid_lines", F.least("estimate", "valid_lines").alias("distinct_keys"))


def heavy_hitters(keys: DataFrame, col: str = "record_key", share: float = 0.01, tracked: int = 16_384) -> DataFrame:
    """Values that hold at least ``share`` of the non-null rows, with their approximate share.

    A value's count is off by at most about ``rows / tracked``, far below the
    ``share``, so values are missed or added only right at that limit.
    """
    most = int(1 / share)  # no more values can reach the share
    found = keys.where(F.col(col).isNotNull()).agg(
        F.count("*").alias("rows"), F.expr(f"approx_top_k({col}, {most}, {tracked})").alias("top"))
    return (found.select("rows", F.inline("top").alias("item", "seen"))
            .select(F.col("item").alias(col), (F.col("seen") / F.col("rows")).alias("est_share"))
            .where(F.col("est_share") >= share))


def quantiles(values: DataFrame, cols: dict[str, str], probs=(0.01, 0.25, 0.5, 0.75, 0.99),
              accuracy: int = 5_000) -> DataFrame:
    """One row per (name, p): a value whose rank is within N/accuracy of p*N."""
    aggs = [F.percentile_approx(c, list(probs), accuracy).alias(name) for name, c in cols.items()]
    wide = values.agg(*aggs)
    rows = [
        F.struct(F.lit(name).alias("coordinate"), F.lit(float(p)).alias("p"), F.get(F.col(name), i).alias("value"))
        for name in cols for i, p in enumerate(probs)
    ]
    return wide.select(F.explode(F.array(*rows)).alias("q")).select("q.coordinate", "q.p", "q.value")
