"""Queries that score valid location points against saved k-means models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.functions.geometry import nearest_center
from landfall.functions.locations import day_of_path
from landfall.operators import hulls, models, points
from landfall.plans import sql_parts as sql
from landfall.sources import scratch, tables
from landfall.sources.settings import setting

MODELS_WRITTEN_TOGETHER = 32


def _scored(spark: SparkSession, folder: str):
    saved = tables.saved_centers(spark, folder)
    loaded = models.load_models(saved)
    pts = points.points(tables.location_lines(spark, folder))
    return saved, loaded, pts


def wssse_for_saved_models(spark: SparkSession, folder: str) -> DataFrame:
    """Per saved model: centers, valid points and their WSSSE."""
    saved, loaded, pts = _scored(spark, folder)
    return models.wssse_per_model(saved, models.score(pts.select("lat", "lon"), loaded))


def cluster_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Size, mean position, extent and mean squared distance of every saved cluster."""
    saved, loaded, pts = _scored(spark, folder)
    return models.profiles(saved, models.score(pts.select("lat", "lon"), loaded))


def farthest_points_from_centers(spark: SparkSession, folder: str) -> DataFrame:
    """Per saved model, the 10 valid points farthest from their nearest center."""
    _, loaded, pts = _scored(spark, folder)
    return models.farthest(models.score(pts, loaded), top=10)


def cluster_counts_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Valid points per saved-model cluster and landing day (the path's dt= folder)."""
    _, loaded, pts = _scored(spark, folder)
    dated = pts.select("lat", "lon", day_of_path("path").alias("day"))
    return (
        models.score(dated, loaded)
        .groupBy("model_id", "cluster_idx", "day")
        .agg(F.count(F.lit(1)).alias("points"))
    )


def compare_saved_models(spark: SparkSession, folder: str) -> DataFrame:
    """How valid points move between the clusters of every pair of saved models."""
    _, loaded, pts = _scored(spark, folder)
    return models.pair_crosstab(pts.select("lat", "lon"), loaded)


def score_locations_with_saved_model(spark: SparkSession, folder: str, table_path: str | None = None) -> DataFrame:
    """Nearest center of every saved model for every valid point, written as a table."""
    _, loaded, pts = _scored(spark, folder)
    scored = models.score(pts, loaded).select("path", "line_no", "model_id", "cluster_idx", "sq_dist")
    table_path = table_path or scratch.new_folder(spark, "saved-model-scores")
    # With a file open for each model, a task need not sort its rows by model.  Spark sorts once the limit is reached.
    with setting(spark, "spark.sql.maxConcurrentOutputFileWriters", min(len(loaded), MODELS_WRITTEN_TOGETHER) + 1):
        scored.write.mode("errorifexists").partitionBy("model_id").parquet(table_path)
    # The folder names hold the model ids; the schema keeps ids like '007' text.
    return spark.read.schema(scored.schema).parquet(table_path).select(scored.columns)


def cluster_drift_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """How well the latest saved model fits each landing day's valid points.

    Per day (the path's dt= folder): points, their total squared distance to
    the nearest center of the latest saved model, and its mean.  A rising
    mean shows when the model should be refitted.
    """
    _, loaded, pts = _scored(spark, folder)
    latest = models.latest_model(loaded)
    dated = pts.select("lat", "lon", day_of_path("path").alias("day"))
    return (
        models.score(dated, [latest])
        .groupBy("day")
        .agg(F.count(F.lit(1)).alias("points"), F.sum("sq_dist").alias("wssse"),
             F.avg("sq_dist").alias("mean_sq_dist"))
        .select(F.lit(latest.model_id).alias("model_id"), "day", "points", "wssse", "mean_sq_dist")
    )


CHANGES = "old_model string, old_cluster int, new_model string, new_cluster int, points bigint"


def cluster_changes_between_models(spark: SparkSession, folder: str) -> DataFrame:
    """Valid points that change cluster between the two latest saved models, per old and new cluster.

    Clusters of two models are matched by their centers: an old one goes on in the
    new one whose center is nearest to it.  Only points that end up elsewhere count.
    """
    _, loaded, pts = _scored(spark, folder)
    latest = sorted(loaded, key=lambda m: (m.saved_at, m.model_id.encode()))[-2:]
    if len(latest) < 2:
        return spark.createDataFrame([], CHANGES)
    old, new = latest
    successor = {idx: min((((a - c) ** 2 + (b - d) ** 2), other) for other, c, d in new.centers)[1]
                 for idx, a, b in old.centers}
    moves = pts.select(*[nearest_center(F.col("lat"), F.col("lon"), m.centers)["cluster"].alias(name)
                         for m, name in ((old, "old_cluster"), (new, "new_cluster"))])
    counted = moves.groupBy("old_cluster", "new_cluster").agg(F.count("*").alias("points"))
    stays = F.struct("old_cluster", "new_cluster").isin(
        [F.struct(F.lit(a).alias("old_cluster"), F.lit(b).alias("new_cluster")) for a, b in successor.items()])
    return counted.where(~stays).select(F.lit(old.model_id).alias("old_model"), "old_cluster",
                                        F.lit(new.model_id).alias("new_model"), "new_cluster", "points")


def outline_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """The area of each cluster of the latest saved model, as a polygon around its valid points: one row per corner.

    Points at exactly 0,0 have no position and are left out.
    """
    latest = models.latest_model(models.load_models(tables.saved_centers(spark, folder)))
    places = points.points(tables.location_lines(spark, folder)).where("lat != 0 or lon != 0").select("lat", "lon")
    own = nearest_center(F.col("lat"), F.col("lon"), latest.centers)["cluster"].cast("int")
    return hulls.outlines(places.withColumn("cluster_idx", own), "cluster_idx")


# --- Reference SQL (DuckDB, tables registered as views under their names) ---

_SCORED = sql.nearest(f"SELECT path, line_no, lat, lon FROM ({sql.POINTS})", "SELECT * FROM saved_centers")

WSSSE_FOR_SAVED_MODELS_SQL = f"""
WITH s AS ({_SCORED}), m AS (SELECT model_id, CAST(count(*) AS INTEGER) AS n_centers FROM saved_centers GROUP BY 1)
SELECT m.model_id, m.n_centers, coalesce(count(s.sq_dist), 0) AS n_points,
       coalesce(sum(s.sq_dist), 0) AS wssse
FROM m LEFT JOIN s USING (model_id) GROUP BY m.model_id, m.n_centers
"""

CLUSTER_PROFILES_SQL = f"""
WITH s AS ({_SCORED})
SELECT c.model_id, c.cluster_idx, count(s.sq_dist) AS n,
       avg(lat) AS mean_lat,
       avg(lon) AS mean_lon, min(s.lat) AS min_lat,
       max(s.lat) AS max_lat, min(s.lon) AS min_lon, max(s.lon) AS max_lon,
       avg(sq_dist) AS mean_sq_dist
FROM saved_centers c LEFT JOIN s USING (model_id, cluster_idx) GROUP BY c.model_id, c.cluster_idx
"""

FARTHEST_POINTS_FROM_CENTERS_SQL = f"""
SELECT model_id, CAST(rank AS INTEGER) AS rank, path, line_no, lat, lon, cluster_idx, sq_dist FROM (
  SELECT *, row_number() OVER (PARTITION BY model_id ORDER BY sq_dist DESC, path, line_no) AS rank FROM ({_SCORED})
) WHERE rank <= 10
"""

CLUSTER_COUNTS_BY_DAY_SQL = f"""
SELECT model_id, cluster_idx, TRY_CAST(regexp_extract(path, '(^|/)dt=([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}})(/|$)', 2) AS DATE) AS day,
       count(*) AS points
FROM ({_SCORED}) GROUP BY ALL
"""

COMPARE_SAVED_MODELS_SQL = f"""
WITH s AS ({_SCORED})
SELECT a.model_id AS model_a, a.cluster_idx AS cluster_a, b.model_id AS model_b, b.cluster_idx AS cluster_b,
       count(*) AS points
FROM s a JOIN s b ON a.path = b.path AND a.line_no = b.line_no AND a.model_id < b.model_id
GROUP BY ALL
"""

SCORE_LOCATIONS_WITH_SAVED_MODEL_SQL = f"SELECT path, line_no, model_id, cluster_idx, sq_dist FROM ({_SCORED})"

# Streaming scoring uses the latest saved model only.
STREAM_SCORE_LOCATIONS_SQL = f"""
SELECT path, line_no, cluster_idx, sq_dist FROM ({sql.nearest(
    f"SELECT path, line_no, lat, lon FROM ({sql.POINTS})",
    "SELECT * FROM saved_centers WHERE model_id = (SELECT arg_max(model_id, (saved_at, model_id)) FROM saved_centers)")})
"""

CLUSTER_DRIFT_BY_DAY_SQL = f"""
WITH latest AS (SELECT * FROM saved_centers
                WHERE model_id = (SELECT arg_max(model_id, (saved_at, model_id)) FROM saved_centers)),
s AS ({sql.nearest(f"SELECT path, line_no, lat, lon FROM ({sql.POINTS})", "SELECT * FROM latest")})
SELECT model_id, TRY_CAST(regexp_extract(path, '(^|/)dt=([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}})(/|$)', 2) AS DATE) AS day,
       count(*) AS points, sum(sq_dist) AS wssse,
       avg(sq_dist) AS mean_sq_dist
FROM s GROUP BY ALL
"""

CLUSTER_CHANGES_BETWEEN_MODELS_SQL = f"""
WITH m AS (SELECT model_id, row_number() OVER (ORDER BY max(saved_at) DESC, model_id DESC) AS age
           FROM saved_centers GROUP BY model_id),
o AS (SELECT * FROM saved_centers WHERE model_id = (SELECT model_id FROM m WHERE age = 2)),
n AS (SELECT * FROM saved_centers WHERE model_id = (SELECT model_id FROM m WHERE age = 1)),
follows AS (
  SELECT o.cluster_idx, arg_min(n.cluster_idx, [(o.center[1] - n.center[1]) * (o.center[1] - n.center[1])
         + (o.center[2] - n.center[2]) * (o.center[2] - n.center[2]), n.cluster_idx]) AS successor
  FROM o CROSS JOIN n GROUP BY o.cluster_idx),
p AS (SELECT path, line_no, lat, lon FROM ({sql.POINTS})),
a AS ({sql.nearest("SELECT * FROM p", "SELECT * FROM o")}),
b AS ({sql.nearest("SELECT * FROM p", "SELECT * FROM n")})
SELECT a.model_id AS old_model, a.cluster_idx AS old_cluster, b.model_id AS new_model, b.cluster_idx AS new_cluster,
       count(*) AS points
FROM a JOIN b USING (path, line_no) JOIN follows f ON f.cluster_idx = a.cluster_idx
WHERE b.cluster_idx <> f.successor GROUP BY ALL
"""
