"""Queries that fit k-means on valid location points (and on embedding vectors)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.functions.geometry import nearest_in_vectors
from landfall.functions.locations import day_of_path
from landfall.operators import cleaning, density, kmeans, merge, model_store, models, point_summaries, points
from landfall.plans.locations import checked_lines
from landfall.sources import scratch, tables, text

K = kmeans.DEFAULT_K
MAX_ITER = kmeans.DEFAULT_MAX_ITER
TOL = kmeans.DEFAULT_TOL
SEED = kmeans.DEFAULT_SEED


def _valid_points(spark: SparkSession, folder: str, extra: tuple[str, ...] = ()) -> DataFrame:
    return kmeans.persist_points(points.points(tables.location_lines(spark, folder), extra))


def _compact(pts: DataFrame, *extra: str) -> DataFrame:
    """(pid, lat, lon, *extra) cached for the passes of a fit.

    ``pid`` is a 64-bit hash of (path, line_no): it identifies a point for
    seeding draws without caching the path text with every point.
    """
    return kmeans.persist_points(pts.select(F.xxhash64("path", "line_no").alias("pid"), "lat", "lon", *extra))


def _compact_points(spark: SparkSession, folder: str) -> DataFrame:
    return _compact(points.points(tables.location_lines(spark, folder)))


def _fit_points(lines: DataFrame) -> DataFrame:
    """(lat, lon, features) of the point lines, cached for a single fit and its report."""
    return kmeans.persist_points(kmeans.with_features(points.points(lines).select("lat", "lon")))


def _finish(result: DataFrame, *cached: DataFrame) -> DataFrame:
    """Write a small result to the checkpoint folder and release the cached points."""
    done = result.checkpoint()
    for df in cached:
        df.unpersist()
    return done


def assign_fitted_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Every valid point with its cluster from a fresh two-cluster fit and its squared distance."""
    pts = _valid_points(spark, folder)
    _, centers = kmeans.fit_centers(pts, K, MAX_ITER, TOL, SEED)
    return kmeans.assign(pts, centers).select("path", "line_no", F.col("cluster").cast("int"), "sq_dist")


def cluster_valid_locations(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Two-cluster fit on valid points only: invalid lines are quarantined, the model saved.

    Writes ``<out>/quarantine`` (path, line_no, value, status) and the
    ``pyspark.ml`` model to ``<out>/model``; returns centers, sizes and WSSSE.
    """
    out = out or scratch.new_folder(spark, "cluster-valid")
    checked = checked_lines(spark, folder)
    checked.where(F.col("status") != "point").select("path", "line_no", "value", "status").write.mode(
        "errorifexists").parquet(f"{out}/quarantine")
    pts = kmeans.persist_points(kmeans.with_features(checked.where(F.col("status") == "point").select("lat", "lon")))
    model, centers = kmeans.fit_centers(pts, K, MAX_ITER, TOL, SEED)
    model.write().save(f"{out}/model")
    return _finish(kmeans.summarize(spark, kmeans.assign(pts, centers), centers), pts)


def save_and_reload_kmeans_model(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Fit, save to a new folder, load back and return the loaded centers."""
    from pyspark.ml.clustering import KMeansModel

    pts = _fit_points(tables.location_lines(spark, folder))
    model, fitted = kmeans.fit_centers(pts, K, MAX_ITER, TOL, SEED)
    pts.unpersist()
    path = path or scratch.new_folder(spark, "kmeans-model")
    if scratch.path_exists(spark, path):
        raise FileExistsError(f"model folder already exists: {path}")
    model.write().save(path)
    loaded = kmeans.sorted_centers(KMeansModel.load(path).clusterCenters())
    if loaded != fitted:
        raise AssertionError("reloaded centers differ from the fitted ones")
    return spark.createDataFrame([(i, a, b) for i, (a, b) in enumerate(loaded)], "cluster int, lat double, lon double")


def clean_and_cluster_locations(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Keep location lines whose first field is a 64-bit integer, then fit two clusters.

    Kept lines are written as text to ``<out>/clean``; kept lines without
    valid coordinates go to ``<out>/quarantine``; the model to ``<out>/model``.
    """
    out = out or scratch.new_folder(spark, "clean-and-cluster")
    kept = cleaning.keep_lines(tables.location_lines(spark, folder), "int64")
    text.write_lines(kept, f"{out}/clean")
    tagged = points.validate(kept, points.exact_header(None))
    tagged.where(F.col("status") != "point").select("path", "line_no", "value", "status").write.mode(
        "errorifexists").parquet(f"{out}/quarantine")
    pts = _fit_points(kept)
    model, centers = kmeans.fit_centers(pts, K, MAX_ITER, TOL, SEED)
    model.write().save(f"{out}/model")
    return _finish(kmeans.summarize(spark, kmeans.assign(pts, centers), centers), pts)


def density_cluster_locations(spark: SparkSession, folder: str) -> DataFrame:
    """Every valid point with the dense area it belongs to, null for isolated points: path, line_no, cluster, core.

    Areas are linked from points at most 0.05 degrees apart that have 10 such neighbours.
    """
    places = scratch.written(points.points(tables.location_lines(spark, folder)), "location-points")
    found = density.density_clusters(places.select("lat", "lon"))
    return places.join(found, ["lat", "lon"]).select("path", "line_no", "cluster", "core")


def kmeans_elbow(spark: SparkSession, folder: str, k_values=range(2, 13)) -> DataFrame:
    """WSSSE of a k-means fit for every k in ``k_values``; all fits share each pass over the points."""
    pts = _compact_points(spark, folder)
    ks = {k: k for k in k_values}
    centers, _, sums = kmeans.fit_together(pts, kmeans.seed_centers(pts, ks), MAX_ITER, TOL)
    pts.unpersist()
    return spark.createDataFrame([(k, len(centers[k]), float(sums[k][:, 3].sum())) for k in ks],
                                 "k int, n_centers int, wssse double")


def kmeans_best_of_restarts(spark: SparkSession, folder: str, seeds=range(1, 11), model_path: str | None = None
                            ) -> DataFrame:
    """Two-cluster fits from several seeded starts; the lowest WSSSE is chosen and saved."""
    pts = _compact_points(spark, folder)
    start = kmeans.seed_centers(pts, dict.fromkeys(seeds, K), {s: s for s in seeds})
    centers, _, sums = kmeans.fit_together(pts, start, MAX_ITER, TOL)
    pts.unpersist()
    costs = {s: float(sums[s][:, 3].sum()) for s in seeds}
    best = min(seeds, key=lambda s: (costs[s], s))
    model_path = model_path or scratch.new_folder(spark, "best-of-restarts")
    model_store.save_models(spark, {f"restart-seed-{best}": kmeans.sorted_centers(centers[best])}, model_path, K,
                            MAX_ITER)
    rows = []
    for s in seeds:
        first, second = [*kmeans.sorted_centers(centers[s]), (None, None), (None, None)][:2]
        rows.append((s, *first, *second, costs[s], s == best))
    return spark.createDataFrame(
        rows, "seed int, lat0 double, lon0 double, lat1 double, lon1 double, wssse double, chosen boolean")


def cluster_locations_per_segment(spark: SparkSession, folder: str, model_path: str | None = None) -> DataFrame:
    """A separate two-cluster fit for every segment (field 18, null its own segment), all fitted together.

    Shifted lines put arbitrary text in field 18, so the number of segments
    grows with the data; the centers of all segments are therefore kept in a
    table joined to the points rather than in the plan.  One model per
    segment is saved (model_id ``segment=<value>``).
    """
    pts = _compact(points.point_records(tables.location_lines(spark, folder)).select(
        "path", "line_no", F.col("latitude").alias("lat"), F.col("longitude").alias("lon"), "segment"), "segment")
    model_path = model_path or scratch.new_folder(spark, "segment-models")
    centers = kmeans.fit_by_key(pts, "segment", K, MAX_ITER, TOL, SEED, id_cols=("pid",)).checkpoint()
    (centers.select(F.concat(F.lit("segment="), F.coalesce("segment", F.lit("<null>"))).alias("model_id"),
                    F.col("cluster").alias("cluster_idx"), F.array("lat", "lon").alias("center"),
                    F.lit(K).alias("k"), F.lit(MAX_ITER).alias("max_iter"), F.current_timestamp().alias("saved_at"))
     .write.mode("errorifexists").parquet(model_path))
    return _finish(kmeans.summarize_by_key(pts, centers, "segment"), pts)


def refit_from_saved_model(spark: SparkSession, folder: str, model_path: str | None = None) -> DataFrame:
    """Continue k-means from every saved model's centers (deterministic warm start)."""
    loaded = models.load_models(tables.saved_centers(spark, folder))
    pts = _compact_points(spark, folder)
    start = {g: [(a, b) for _, a, b in m.centers] for g, m in enumerate(loaded)}
    centers, iterations, sums = kmeans.fit_together(pts, start, {g: m.max_iter for g, m in enumerate(loaded)}, TOL)
    pts.unpersist()
    model_path = model_path or scratch.new_folder(spark, "refitted-models")
    model_store.save_models(spark, {f"{m.model_id}-refit": centers[g] for g, m in enumerate(loaded)}, model_path,
                            {f"{m.model_id}-refit": m.k for m in loaded},
                            {f"{m.model_id}-refit": m.max_iter for m in loaded})
    rows = [(m.model_id, idx, *centers[g][i], int(sums[g][i, 0]), iterations[g], float(sums[g][:, 3].sum()))
            for g, m in enumerate(loaded) for i, (idx, _, _) in enumerate(m.centers)]
    return spark.createDataFrame(
        rows, "model_id string, cluster_idx int, lat double, lon double, n bigint, iterations int, wssse double")


def refit_and_promote_model(spark: SparkSession, folder: str, model_path: str | None = None,
                            test_days: int = 7) -> DataFrame:
    """Refit the latest saved model on older points and keep the better one on the newest days.

    The refitted model is saved to a new folder, under a new name, only if its
    total squared distance over the test points is lower.
    """
    current = models.latest_model(models.load_models(tables.saved_centers(spark, folder)))
    pts = kmeans.persist_points(points.points(tables.location_lines(spark, folder)).select(
        "lat", "lon", day_of_path("path").alias("day")).where("day IS NOT NULL"))
    newest = F.date_sub(F.lit(pts.agg(F.max("day")).first()[0]).cast("date"), test_days)
    start = [(a, b) for _, a, b in current.centers]
    refitted, _, _ = kmeans.fit_together(pts.where(F.col("day") <= newest), {0: start}, current.max_iter, TOL)
    sums = kmeans.cluster_sums(pts.where(F.col("day") > newest), {0: start, 1: refitted[0]})
    pts.unpersist()
    costs = [float(sums[fit][:, 3].sum()) for fit in (0, 1)]
    better = costs[1] < costs[0]
    if better:
        name = f"{current.model_id}-refit"
        model_store.save_models(spark, {name: refitted[0]}, model_path or scratch.new_folder(spark, "promoted-model"),
                                current.k, current.max_iter)
    return spark.createDataFrame(
        [(name, int(sums[fit][:, 0].sum()), costs[fit], better == bool(fit))
         for fit, name in enumerate(("current", "refitted"))],
        "candidate string, points bigint, wssse double, promoted boolean")


def rolling_location_clusters(spark: SparkSession, folder: str, summaries_path: str | None = None,
                              window_days: int = 28) -> DataFrame:
    """Where the two main clusters lay on every landing day, over the ``window_days`` days that end with it.

    ``summaries_path`` keeps a small summary of each day's points.  A later run over a folder that holds all lines of
    new or changed days reads only those and answers for all days.
    """
    summaries_path = summaries_path or scratch.new_folder(spark, "point-summaries")
    lines = tables.location_lines(spark, folder).withColumn("day", day_of_path("path")).where("day IS NOT NULL")
    point_summaries.store_days(spark, lines.select("day"), points.points(lines, ("day",)), summaries_path)
    return point_summaries.rolling_clusters(merge.read_table(spark, summaries_path), window_days, K)


def cluster_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Two-cluster fit on embedding vectors; every usable vector labelled with its cluster."""
    emb = tables.read_table(spark, folder, "embeddings").select(
        "vec_id", F.col("embedding").cast("array<double>").alias("x"))
    finite = F.forall("x", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) != F.lit(float("inf"))))
    usable = emb.where(F.col("x").isNotNull() & finite).withColumn("dim", F.size("x"))
    dims = usable.groupBy("dim").agg(F.count(F.lit(1)).alias("c")).orderBy(F.col("c").desc(), F.col("dim").desc())
    top = dims.first()
    if top is None:
        raise ValueError("no usable embedding vector")
    vecs = kmeans.persist_points(usable.where(F.col("dim") == top.dim).select("vec_id", "x"))
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.functions import array_to_vector

    fit = KMeans(k=K, maxIter=MAX_ITER, tol=TOL, seed=SEED, featuresCol="features").fit(
        vecs.select(array_to_vector("x").alias("features")))
    centers = sorted([float(v) for v in c] for c in fit.clusterCenters())
    lit_centers = F.array(*[F.array(*[F.lit(v) for v in c]) for c in centers])
    near = nearest_in_vectors(F.col("x"), lit_centers)
    return vecs.select("vec_id", near["cluster"].cast("int").alias("cluster"), near["sq_dist"].alias("sq_dist"))
