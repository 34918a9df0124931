"""K-means on (latitude, longitude) points.

Two engines:

* :func:`fit_centers` wraps ``pyspark.ml.clustering.KMeans`` (k-means||
  initialisation, Lloyd iterations), the library fit the cleaning-and-
  clustering jobs use.
* :func:`seed_centers` and :func:`fit_together` run many independent fits over
  the same points at once -- one per value of k, seed or saved model.  Each
  iteration is one pass in which every task adds up its points per fit and
  cluster with NumPy; only those sums are shuffled and reach the driver, and
  no point is copied.
* :func:`fit_by_key` fits one model per group of points, for any number of
  groups, with the centers kept in a table.

Centers are numbered by ascending (lat, lon) after a fit, so output does not
depend on the library's internal numbering.  WSSSE is always recomputed from
the final centers, never taken from the training summary.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from landfall.functions.geometry import nearest_center, nearest_in_array

DEFAULT_K = 2
DEFAULT_MAX_ITER = 20
DEFAULT_TOL = 1e-4
DEFAULT_SEED = 42

SEEDING_PASSES = 5
LOCAL_TRIES = 8

# Centers carried by one pass over the points; more are spread over several passes.
CENTERS_PER_PASS = 20_000


def fit_centers(points: DataFrame, k: int = DEFAULT_K, max_iter: int = DEFAULT_MAX_ITER,
                tol: float = DEFAULT_TOL, seed: int = DEFAULT_SEED, cols: Sequence[str] = ("lat", "lon")):
    """Fit ``pyspark.ml`` k-means; returns (model, centers sorted ascending).

    Points that :func:`with_features` prepared and the caller persisted are used
    as they are, so they are cached once.  Raises on empty input, like the library.
    """
    from pyspark.ml.clustering import KMeans

    cached = "features" in points.columns
    feats = points if cached else persist_points(with_features(points, cols).select("features"))
    try:
        model = KMeans(k=k, maxIter=max_iter, tol=tol, seed=seed, featuresCol="features",
                       initMode="k-means||", initSteps=2).fit(feats)
    finally:
        if not cached:
            feats.unpersist()
    centers = sorted(tuple(float(x) for x in c) for c in model.clusterCenters())
    return model, centers


def with_features(points: DataFrame, cols: Sequence[str] = ("lat", "lon")) -> DataFrame:
    """``points`` with the vector column that the library fits on."""
    from pyspark.ml.functions import array_to_vector

    return points.withColumn("features", array_to_vector(F.array(*[F.col(c).cast("double") for c in cols])))


def assign(points: DataFrame, centers: Sequence[Sequence[float]], lat: str = "lat", lon: str = "lon") -> DataFrame:
    """Add ``cluster`` (index into ``centers``) and ``sq_dist`` of the nearest center."""
    nearest = nearest_center(F.col(lat), F.col(lon), [(i, c[0], c[1]) for i, c in enumerate(centers)])
    return points.withColumn("_near", nearest).select(
        "*", F.col("_near.cluster").alias("cluster"), F.col("_near.sq_dist").alias("sq_dist")
    ).drop("_near")


def summarize(spark: SparkSession, assigned: DataFrame, centers: Sequence[Sequence[float]],
              digits: int | None = None) -> DataFrame:
    """One row per center: cluster, lat, lon, n, wssse (total over all clusters)."""
    stats = assigned.groupBy("cluster").agg(F.count(F.lit(1)).alias("n"), F.sum("sq_dist").alias("cost"))
    table = spark.createDataFrame(
        [(i, float(c[0]), float(c[1])) for i, c in enumerate(centers)], "cluster int, lat double, lon double"
    )
    # k rows
    joined = table.join(F.broadcast(stats), "cluster", "left").select(
        "cluster", "lat", "lon", F.coalesce("n", F.lit(0)).cast("bigint").alias("n"), "cost"
    )
    from pyspark.sql import Window

    # k rows only: a single-partition window is fine here
    total = F.coalesce(F.sum("cost").over(Window.partitionBy()), F.lit(0.0))
    out = joined.select("cluster", "lat", "lon", "n", total.alias("wssse"))
    if digits is not None:
        out = out.select("cluster", F.round("lat", digits).alias("lat"), F.round("lon", digits).alias("lon"), "n",
                         F.round("wssse", 4).alias("wssse"))
    return out


def persist_points(points: DataFrame) -> DataFrame:
    """Keep points across the passes of a fit (memory first, spilling to disk)."""
    return points.persist(StorageLevel.MEMORY_AND_DISK)


# ---------------------------------------------------------------------------
# Many fits over the same points
# ---------------------------------------------------------------------------

Centers = list[tuple[float, float]]


def seed_centers(points: DataFrame, ks: Mapping[int, int], seeds: Mapping[int, int] | None = None,
                 id_col: str = "pid") -> dict[int, Centers]:
    """Starting centers for every fit (k-means||): ``ks[fit]`` of them, fewer if there are fewer distinct points.

    A few passes over all points each draw many candidates, by the squared distance to those
    before.  One more pass counts the points nearest each candidate, and the centers are
    chosen among the candidates by those weights.  The passes therefore do not grow with k.  Draws hash the
    64-bit ``id_col``, so they do not depend on partitioning.  Fits with the same seed share their candidates.
    """
    seed_of = {fit: (seeds or {}).get(fit, DEFAULT_SEED) for fit in ks}
    wanted = {seed: max(k for fit, k in ks.items() if seed_of[fit] == seed) for seed in seed_of.values()}
    candidates: dict[int, Centers] = {seed: [] for seed in wanted}
    growing = {seed for seed, k in wanted.items() if k > 0}
    for _ in range(SEEDING_PASSES):
        drawn = _draw(points, {seed: candidates[seed] for seed in sorted(growing)}, wanted, id_col) if growing else {}
        for seed, centers in drawn.items():
            candidates[seed] += centers
        growing = set(drawn)
    weights = cluster_sums(points, candidates)
    return {fit: _choose(np.array(candidates[seed_of[fit]]).reshape(-1, 2), weights[seed_of[fit]][:, 0], k, seed_of[fit])
            for fit, k in ks.items()}


def _draw(points: DataFrame, chosen: Mapping[int, Centers], wanted: Mapping[int, int], id_col: str) -> dict[int, Centers]:
    """Up to twice ``wanted`` distinct points for every seed, by their squared distance to those ``chosen`` before.

    Every point waits for a random time that is shorter the farther it is away,
    and the first ones are drawn.  Waits are compared by their logarithm.
    """

    def first(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in rows:
            ids, lat, lon = (part.column(i).to_numpy() for i in range(3))
            for seed, centers in chosen.items():
                away = np.full(len(lat), np.inf if centers else 1.0)
                for x, y in centers:
                    np.minimum(away, (lat - x) ** 2 + (lon - y) ** 2, out=away)
                at = np.flatnonzero(away)
                wait = np.log(-np.log(_uniform(ids[at], seed, len(centers)))) - np.log(away[at])
                at, wait = at[order := np.argsort(wait, kind="stable")], wait[order]
                # Of equal points only the first counts.
                own = np.sort(np.unique(lat[at] + 1j * lon[at], return_index=True)[1])[:2 * wanted[seed]]
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(own), seed), pa.int64()), pa.array(wait[own]),
                                                  pa.array(lat[at[own]]), pa.array(lon[at[own]])], ["seed", "wait", "lat", "lon"])

    waits = (points.select(id_col, "lat", "lon").mapInArrow(first, "seed long, wait double, lat double, lon double")
             .groupBy("seed", "lat", "lon").agg(F.min("wait").alias("wait")))
    place = F.row_number().over(Window.partitionBy("seed").orderBy("wait", "lat", "lon"))
    found: dict[int, Centers] = {}
    for r in waits.withColumn("place", place).where(F.col("place") <= 2 * max(wanted.values())).orderBy("seed", "place").collect():
        if r.place <= 2 * wanted[r.seed]:
            found.setdefault(r.seed, []).append((r.lat, r.lon))
    return found


def _choose(candidates: np.ndarray, weights: np.ndarray, k: int, seed: int) -> Centers:
    """``k`` of the candidates by k-means++ and a few weighted iterations, the best of several tries."""
    best, least = candidates[:0], np.inf
    random = np.random.default_rng(seed)
    for _ in range(LOCAL_TRIES if 0 < k < len(candidates) else 0):
        away, centers = weights.astype(float), np.zeros((0, 2))
        while len(centers) < k and away.sum() > 0:
            centers = np.vstack([centers, candidates[random.choice(len(candidates), p=away / away.sum())]])
            apart = ((candidates[:, None] - centers[None]) ** 2).sum(axis=2)
            away = weights * apart.min(axis=1)
        for _ in range(DEFAULT_MAX_ITER):
            own = ((candidates[:, None] - centers[None]) ** 2).sum(axis=2).argmin(axis=1)
            total = np.bincount(own, weights, len(centers))
            moved = np.stack([np.bincount(own, weights * c, len(centers)) for c in candidates.T], axis=1)
            centers = np.where(total[:, None] > 0, moved / np.maximum(total, 1e-300)[:, None], centers)
        cost = (weights * ((candidates[:, None] - centers[None]) ** 2).sum(axis=2).min(axis=1)).sum()
        if cost < least:
            best, least = centers, cost
    return [(float(a), float(b)) for a, b in (candidates[:k] if len(candidates) <= k else best)]


def _uniform(ids: np.ndarray, seed: int, step: int) -> np.ndarray:
    """A number between 0 and 1 (both exclusive) for each 64-bit id, other ones for every seed and step."""
    mixed = ids.astype(np.int64).view(np.uint64) + np.random.SeedSequence([seed, step]).generate_state(1, np.uint64)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed = (mixed ^ mixed >> np.uint64(shift)) * np.uint64(factor)
    return ((mixed ^ mixed >> np.uint64(31)) >> np.uint64(12)).astype(float) / 2.0**52 + 2.0**-53


def cluster_sums(points: DataFrame, fits: Mapping[int, Sequence[Sequence[float]]]) -> dict[int, np.ndarray]:
    """For every fit, a row per center: points nearest it, their summed lat and lon, and squared distances.

    Ties go to the earlier center.  Fits are taken together while their centers
    number at most ``CENTERS_PER_PASS``; each such batch is one pass.
    """
    found = {fit: np.zeros((len(centers), 4)) for fit, centers in fits.items()}
    for batch in batches(list(fits), CENTERS_PER_PASS, lambda fit: len(fits[fit])):
        carried = {fit: np.asarray(fits[fit], float) for fit in batch if len(fits[fit])}

        def add_up(rows: Iterator[pa.RecordBatch], carried=carried) -> Iterator[pa.RecordBatch]:
            sums = {fit: np.zeros((len(centers), 4)) for fit, centers in carried.items()}
            for part in rows:
                lat, lon = (part.column(i).to_numpy() for i in range(2))
                for fit, centers in carried.items():
                    step = max(1, 4_000_000 // len(centers))
                    for at in range(0, len(lat), step):
                        x, y = lat[at:at + step], lon[at:at + step]
                        away = (x[:, None] - centers[:, 0]) ** 2 + (y[:, None] - centers[:, 1]) ** 2
                        own = away.argmin(axis=1)
                        for i, weights in enumerate((None, x, y, away[np.arange(len(x)), own])):
                            sums[fit][:, i] += np.bincount(own, weights, len(centers))
            for fit, table in sums.items():
                used = np.flatnonzero(table[:, 0])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(used), fit), pa.int32()), pa.array(used, pa.int32()),
                     *(pa.array(table[used, i]) for i in range(4))], ["fit", "cluster", "n", "lat", "lon", "cost"])

        kind = "fit int, cluster int, n double, lat double, lon double, cost double"
        totals = (points.select("lat", "lon").mapInArrow(add_up, kind).groupBy("fit", "cluster")
                  .agg(*[F.sum(c).alias(c) for c in ("n", "lat", "lon", "cost")]).collect())
        for r in totals:
            found[r.fit][r.cluster] = r.n, r.lat, r.lon, r.cost
    return found


def fit_together(points: DataFrame, start: Mapping[int, Sequence[Sequence[float]]],
                 max_iter: int | Mapping[int, int] = DEFAULT_MAX_ITER, tol: float = DEFAULT_TOL
                 ) -> tuple[dict[int, Centers], dict[int, int], dict[int, np.ndarray]]:
    """Lloyd iterations for every fit at once: centers, iterations run, and the final :func:`cluster_sums`.

    An iteration moves every center with points to their mean; others stay.
    A fit stops after its ``max_iter`` iterations, or after the first in which
    no center moved more than ``tol``.
    """
    centers = {fit: [(float(a), float(b)) for a, b in own] for fit, own in start.items()}
    limits = {fit: max_iter[fit] if isinstance(max_iter, Mapping) else max_iter for fit in centers}
    iterations = dict.fromkeys(centers, 0)
    active = {fit for fit in centers if limits[fit] > 0 and centers[fit]}
    while active:
        for fit, sums in cluster_sums(points, {fit: centers[fit] for fit in sorted(active)}).items():
            old = np.asarray(centers[fit])
            new = np.where(sums[:, :1] > 0, sums[:, 1:3] / np.maximum(sums[:, :1], 1), old)
            centers[fit] = [(float(a), float(b)) for a, b in new]
            iterations[fit] += 1
            if ((new - old) ** 2).sum(axis=1).max() <= tol * tol or iterations[fit] >= limits[fit]:
                active.discard(fit)
    return centers, iterations, cluster_sums(points, centers)


def sorted_centers(cs: Sequence[Sequence[float]]) -> list[tuple[float, float]]:
    return sorted((float(a), float(b)) for a, b in cs)


def batches(items: Sequence, budget: int, weight) -> list[list]:
    """Split ``items`` into consecutive batches whose total ``weight`` stays within ``budget``."""
    out: list[list] = [[]]
    used = 0
    for it in items:
        w = weight(it)
        if out[-1] and used + w > budget:
            out.append([])
            used = 0
        out[-1].append(it)
        used += w
    return [b for b in out if b]


# ---------------------------------------------------------------------------
# Grouped fits with many groups: centers kept in a table, not in the plan
# ---------------------------------------------------------------------------

CENTERS_TYPE = "array<struct<lat:double,lon:double>>"


def _hash_uniform(cols: Sequence[str], seed: int, step: int) -> Column:
    h = F.xxhash64(*[F.col(c) for c in cols], F.lit(seed), F.lit(step)).bitwiseAND(F.lit((1 << 53) - 1))
    return (h.cast("double") + F.lit(0.5)) / F.lit(float(1 << 53))


# Parts that the points of a group are dealt over when they meet its centers.
PARTS = 32


def _with_centers(points: DataFrame, centers: DataFrame) -> DataFrame:
    """``points`` (with ``_gk`` and ``_part``) joined to their group's row of ``centers``.

    The centers are repeated for every part, so a group with a large share of
    the points is spread over tasks if the tables are too large for a broadcast.
    """
    return points.join(centers.withColumn("_part", F.explode(F.lit(list(range(PARTS))))), ["_gk", "_part"])


def fit_by_key(points: DataFrame, key: str, k: int = DEFAULT_K, max_iter: int = DEFAULT_MAX_ITER,
               tol: float = DEFAULT_TOL, seed: int = DEFAULT_SEED,
               id_cols: Sequence[str] = ("path", "line_no")) -> DataFrame:
    """One k-means fit per value of ``key`` (null is its own group), for any number of groups.

    The centers of all groups form a table (groups x k rows) joined to the
    points on the group key.  Seeding is k-means++ (one
    pass per center), then Lloyd iterations until every group has moved less
    than ``tol`` or ``max_iter`` is reached; lineage is cut with
    ``checkpoint()`` after every pass.  Returns (key, cluster, lat, lon)
    with clusters numbered by ascending (lat, lon) within each group.
    """
    gk = F.struct(F.col(key).isNull().alias("is_null"), F.coalesce(F.col(key), F.lit("")).alias("v"))
    # ``points`` should be cached by the caller; every pass reads it
    part = F.pmod(F.xxhash64(*id_cols), F.lit(PARTS)).cast("int").alias("_part")
    pts = points.select(*id_cols, key, "lat", "lon", gk.alias("_gk"), part)
    first = pts.groupBy("_gk").agg(
        F.first(key, ignorenulls=False).alias(key),
        F.min_by(F.struct("lat", "lon"), _hash_uniform(id_cols, seed, 0)).alias("c"))
    centers = first.select("_gk", key, F.array("c").cast(CENTERS_TYPE).alias("centers")).checkpoint()
    for step in range(1, k):
        near = nearest_in_array(F.col("lat"), F.col("lon"), F.col("centers"))
        picks = (
            _with_centers(pts, centers.select("_gk", "centers"))
            .withColumn("_d2", near["sq_dist"])
            .where(F.col("_d2") > 0)
            .groupBy("_gk")
            .agg(F.min_by(F.struct("lat", "lon"), -F.log(_hash_uniform(id_cols, seed, step)) / F.col("_d2"))
                 .alias("c"))
        )
        centers = centers.join(picks, "_gk", "left").select(
            "_gk", key,
            F.when(F.col("c").isNotNull(), F.concat("centers", F.array("c").cast(CENTERS_TYPE)))
            .otherwise(F.col("centers")).alias("centers"),
        ).checkpoint()
    state = centers.select("_gk", key, "centers", F.lit(True).alias("active"), F.lit(0).alias("iterations"))
    while state.where("active").limit(1).count() > 0:
        live = state.where("active").select("_gk", "centers")
        near = nearest_in_array(F.col("lat"), F.col("lon"), F.col("centers"))
        sums = (
            _with_centers(pts, live)
            .withColumn("_c", near["cluster"])
            .groupBy("_gk", "_c")
            .agg((F.sum("lat") / F.count(F.lit(1))).alias("mlat"), (F.sum("lon") / F.count(F.lit(1))).alias("mlon"))
            .groupBy("_gk")
            .agg(F.map_from_entries(F.collect_list(F.struct("_c", F.struct(F.col("mlat").alias("lat"),
                                                                              F.col("mlon").alias("lon")))))
                 .alias("means"))
        )
        moved_to = F.transform("centers", lambda c, i: F.coalesce(F.try_element_at(F.col("means"), i), c))
        step_df = state.join(sums, "_gk", "left").withColumn("_new", moved_to.cast(CENTERS_TYPE))
        shift = F.array_max(F.zip_with("centers", "_new", lambda a, b: (a["lat"] - b["lat"]) * (a["lat"] - b["lat"])
                                       + (a["lon"] - b["lon"]) * (a["lon"] - b["lon"])))
        state = step_df.select(
            "_gk", key,
            F.when(F.col("active"), F.col("_new")).otherwise(F.col("centers")).alias("centers"),
            F.when(F.col("active"), (shift > F.lit(tol * tol)) & (F.col("iterations") + 1 < F.lit(max_iter)))
            .otherwise(F.lit(False)).alias("active"),
            F.when(F.col("active"), F.col("iterations") + 1).otherwise(F.col("iterations")).alias("iterations"),
        ).checkpoint()
    final = state.select("_gk", key, F.array_sort(F.array_distinct("centers")).alias("centers"))
    return final.select("_gk", key, F.posexplode("centers").alias("cluster", "c")).select(
        "_gk", key, F.col("cluster").cast("int").alias("cluster"), F.col("c.lat").alias("lat"),
        F.col("c.lon").alias("lon"))


def summarize_by_key(points: DataFrame, centers: DataFrame, key: str) -> DataFrame:
    """Per group and center: n (points nearest it) and the group's total WSSSE."""
    from pyspark.sql import Window

    gk = F.struct(F.col(key).isNull().alias("is_null"), F.coalesce(F.col(key), F.lit("")).alias("v"))
    arrays = centers.groupBy("_gk").agg(
        F.array_sort(F.collect_list(F.struct("cluster", "lat", "lon"))).alias("cs"))
    table = arrays.select("_gk", F.transform("cs", lambda c: F.struct(c["lat"].alias("lat"),
                                                                     c["lon"].alias("lon"))).alias("centers"))
    near = nearest_in_array(F.col("lat"), F.col("lon"), F.col("centers"))
    part = F.pmod(F.xxhash64("lat", "lon", F.monotonically_increasing_id()), F.lit(PARTS)).cast("int").alias("_part")
    stats = (
        _with_centers(points.select("lat", "lon", gk.alias("_gk"), part), table)
        .select("_gk", near["cluster"].alias("cluster"), near["sq_dist"].alias("sq_dist"))
        .groupBy("_gk", "cluster").agg(F.count(F.lit(1)).alias("n"), F.sum("sq_dist").alias("cost"))
    )
    w = Window.partitionBy("_gk")
    return (
        centers.join(stats, ["_gk", "cluster"], "left")
        .select(key, "cluster", "lat", "lon", F.coalesce("n", F.lit(0)).cast("bigint").alias("n"),
                F.sum(F.coalesce("cost", F.lit(0.0))).over(w).alias("wssse"))
    )
