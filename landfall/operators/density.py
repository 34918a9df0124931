"""Clusters of any shape where points lie densely; isolated points are noise.

A point with at least ``min_points`` points within ``radius``, itself included, is a core
point, and core points that close to each other belong to one cluster.  Comparing all
points of a crowded area would take forever, so equal points are one position with a
count, and a grid divides the plane into cells in which all points are neighbours.  All
points of a cell that holds ``min_points`` are core points without any comparison.

What is left are questions between neighbouring cells.  They are answered by the
smallest boxes around their positions: boxes that are wholly within the radius, or wholly
beyond it, need no closer look, and only those in between are divided into smaller
ones.  A cell with a third of all points therefore costs little more than others.
"""

from __future__ import annotations

import itertools
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landfall.operators.components import connected_components
from landfall.operators.merge import positions as numbered
from landfall.sources.scratch import written

RADIUS = 0.05
MIN_POINTS = 10

LEVELS = (0, 1, *range(3, 52, 2))
"""How often the sides of a cell are halved, round by round; the last tells any two coordinates apart."""


def _boxes(members: DataFrame, group: str, side: float, level: int, above: int) -> DataFrame:
    """The smallest box around the members of each group in every part of a cell.

    ``{group}_part`` is the part; ``{group}_whole`` the one it belonged to ``above`` halvings before.
    """
    parts = [F.floor(F.col(c) / F.lit(side / 2**level)) for c in ("lat", "lon")]
    edges = [f(c).alias(f"{group}_{name}_{c}") for name, f in (("min", F.min), ("max", F.max)) for c in ("lat", "lon")]
    boxes = members.groupBy(group, F.struct(parts[0].alias("y"), parts[1].alias("x")).alias(f"{group}_part")).agg(
        *edges, F.sum("points").alias(f"{group}_points"))
    part = F.col(f"{group}_part")
    whole = F.struct(F.shiftright(part["y"], above).alias("y"), F.shiftright(part["x"], above).alias("x"))
    return boxes.withColumn(f"{group}_whole", whole)


def _length(side: Callable[[str], Column]) -> Column:
    return F.sqrt(side("lat") * side("lat") + side("lon") * side("lon"))


def _gap(c: str) -> Column:
    """Between the nearest edges of two boxes."""
    return F.greatest(F.col(f"b_min_{c}") - F.col(f"a_max_{c}"), F.col(f"a_min_{c}") - F.col(f"b_max_{c}"), F.lit(0.0))


def _span(c: str) -> Column:
    """Between the farthest edges of two boxes."""
    return F.greatest(F.col(f"b_max_{c}") - F.col(f"a_min_{c}"), F.col(f"a_max_{c}") - F.col(f"b_min_{c}"))


def within_reach(pairs: DataFrame, left: DataFrame, right: DataFrame, radius: float, side: float,
                 still_open: Callable[[DataFrame, DataFrame], DataFrame]) -> DataFrame:
    """Which of the ``pairs`` (a, b) of groups have positions within ``radius``: a, b, points.

    ``left`` (a, lat, lon, points) and ``right`` (b, lat, lon, points) hold the groups'
    positions.  ``points`` counts those of a part of b within reach of all of a part
    of a; for groups a of a single position they add up to its neighbours.
    ``still_open`` gets all that was found so far and the pairs not yet decided, and
    leaves those that still matter.
    """
    found, level_before, open_pairs = None, 0, pairs
    for level in LEVELS:
        a, b = (_boxes(members, group, side, level, level - level_before) for members, group in ((left, "a"), (right, "b")))
        keys = [["a"], ["b"]] if level == 0 else [["a", "a_whole"], ["b", "b_whole"]]
        judged = written(
            open_pairs.join(a, keys[0]).join(b, keys[1])
            .select("a", "b", F.col("a_part").alias("a_whole"), F.col("b_part").alias("b_whole"),
                    F.col("b_points").alias("points"), _length(_gap).alias("least"), _length(_span).alias("most"))
            .where(F.col("least") <= radius), "box-pairs")
        near = judged.where(F.col("most") <= radius).select("a", "b", "points")
        found = near if found is None else found.unionByName(near)
        open_pairs = written(still_open(found, judged.where(F.col("most") > radius).select("a", "b", "a_whole", "b_whole")),
                             "open-pairs")
        if open_pairs.isEmpty():
            break
        # Stored, since Spark can then divide the positions of a crowded cell over many tasks.
        left = written(left.join(open_pairs.select("a").distinct(), "a", "left_semi"), "open-positions")
        right = written(right.join(open_pairs.select("b").distinct(), "b", "left_semi"), "open-positions")
        level_before = level
    return found


def _neighbours(cells: DataFrame, keep: Callable[[int, int], bool]) -> DataFrame:
    """``cells`` with a row for each ``near`` cell that ``keep`` accepts, of those that the radius can reach."""
    steps = [(y, x) for y, x in itertools.product(range(-2, 3), repeat=2) if keep(y, x)]
    offsets = F.array(*[F.struct(F.lit(y).alias("y"), F.lit(x).alias("x")) for y, x in steps])
    near = F.struct((F.col("cell.y") + F.col("step.y")).alias("y"), (F.col("cell.x") + F.col("step.x")).alias("x"))
    return cells.withColumn("step", F.explode(offsets)).withColumn("near", near).drop("step")


def density_clusters(points: DataFrame, radius: float = RADIUS, min_points: int = MIN_POINTS) -> DataFrame:
    """One row per position of ``points`` (lat, lon): lat, lon, cluster, core.

    Clusters are numbered from 0 by their least core position (lat, lon).  A position that is
    no core point belongs to the lowest-numbered cluster with a core point within
    ``radius``, or to none (null).  Repeated points count each; no points give an empty result.
    """
    side = 0.7 * radius  # the diagonal of a cell is just under the radius
    cell = F.struct(*(F.floor(F.col(c) / F.lit(side)).alias(n) for c, n in (("lat", "y"), ("lon", "x"))))
    counted = written(points.groupBy((F.col("lat") + 0.0).alias("lat"), (F.col("lon") + 0.0).alias("lon"))
                      .agg(F.count("*").alias("points")).withColumn("cell", cell), "positions")
    crowded = counted.groupBy("cell").agg((F.sum("points") >= min_points).alias("crowded"))
    marked = written(counted.join(crowded, "cell"), "marked-positions")

    # Count the neighbours of positions in cells with few points.
    position = F.struct("lat", "lon")
    lone = marked.where("not crowded")
    singles = lone.select(position.alias("a"), "lat", "lon", "points")
    groups = marked.select(F.col("cell").alias("b"), "lat", "lon", "points")
    around = _neighbours(lone.select("cell", position.alias("a")), lambda y, x: True).select("a", F.col("near").alias("b"))
    enough = F.sum("points") >= min_points
    reached = within_reach(
        around, singles, groups, radius, side,
        lambda found, pairs: pairs.join(found.groupBy("a").agg(enough.alias("enough")).where("enough"), "a", "left_anti"))
    core_singles = reached.groupBy("a").agg(enough.alias("core")).where("core").select("a.lat", "a.lon", "core")
    known = written(marked.join(core_singles, ["lat", "lon"], "left")
                    .select("lat", "lon", "points", "cell", (F.col("crowded") | F.coalesce("core", F.lit(False))).alias("core")),
                    "core-positions")

    # Core points of one cell belong together; find the cells that touch.
    core = known.where("core")
    cells = written(core.select("cell").distinct(), "core-cells")
    beside = _neighbours(cells, lambda y, x: (y, x) > (0, 0)).select(F.col("cell").alias("a"), F.col("near").alias("b"))
    members = core.select("lat", "lon", "points", "cell")

    def between_components(found: DataFrame, pairs: DataFrame) -> DataFrame:
        roots = written(connected_components(found), "cell-components")
        ends = [roots.select(F.col("node").alias(end), F.col("root").alias(f"{end}_root")) for end in "ab"]
        joined = pairs.join(ends[0], "a", "left").join(ends[1], "b", "left")
        return joined.where(~F.col("a_root").eqNullSafe(F.col("b_root")) | F.col("a_root").isNull()).select(*pairs.columns)

    touching = within_reach(beside.join(cells.withColumnRenamed("cell", "b"), "b", "left_semi"),
                            members.withColumnRenamed("cell", "a"), members.withColumnRenamed("cell", "b"), radius, side,
                            between_components)
    rooted = cells.join(connected_components(touching).withColumnRenamed("node", "cell"), "cell", "left").select(
        "cell", F.coalesce("root", "cell").alias("root"))
    first = core.groupBy("cell").agg(F.min(position).alias("first")).join(rooted, "cell")
    order = numbered(first.groupBy("root").agg(F.min("first").alias("first")), ["first"])
    clusters = written(rooted.join(order, "root").select("cell", (F.col("position") - 1).cast("int").alias("cluster")),
                       "clusters")

    # Other positions join the first cluster that reaches them.
    others = known.where("not core")
    around = _neighbours(others.select("cell", position.alias("a")), lambda y, x: True).select("a", F.col("near").alias("b"))
    reached = within_reach(
        around.join(cells.withColumnRenamed("cell", "b"), "b", "left_semi"), others.select(position.alias("a"), "lat", "lon", "points"),
        members.withColumnRenamed("cell", "b"), radius, side,
        lambda found, pairs: pairs.join(found.select("a", "b").distinct(), ["a", "b"], "left_anti"))
    joined = reached.join(clusters.withColumnRenamed("cell", "b"), "b").groupBy("a").agg(F.min("cluster").alias("cluster"))
    border = others.join(joined.select("a.lat", "a.lon", "cluster"), ["lat", "lon"], "left")
    return core.join(clusters, "cell").unionByName(border).select("lat", "lon", "cluster", "core")
