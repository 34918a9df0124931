"""Connected components of a graph that is too large for one machine.

Every round gives the nodes a new random order, and each node points to the
first of itself and its neighbours in it.  The graph then shrinks to the nodes
that were pointed to, to well under its size on average, so the rounds
needed grow with the logarithm of the graph.  A node with very many neighbours
costs no more than others: neighbours are reduced by each task before the
shuffle.  Every round is written to the shared folder.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.sources.scratch import written


def connected_components(links: DataFrame) -> DataFrame:
    """For links (a, b), every node with the ``root`` that its component shares.

    Links may repeat, point both ways or join a node to itself.  No links give
    an empty result.
    """
    links = written(links.select("a", "b").where("a != b"), "links")
    steps: list[DataFrame] = []
    for number in count():
        if links.isEmpty():
            break

        def order(node: str, salt: int = number) -> F.Column:
            return F.struct(F.xxhash64(node, F.lit(salt)).alias("turn"), F.col(node).alias("node"))

        both = links.union(links.select("b", "a"))
        step = written(both.groupBy("a").agg(F.min(order("b")).alias("next"))
                       .select(F.col("a").alias("node"), F.least("next", order("a")).getField("node").alias("to")),
                       "component-step")
        steps.append(step)
        ends = [step.select(F.col("node").alias(end), F.col("to").alias(f"{end}_to")) for end in "ab"]
        links = written(links.join(ends[0], "a").join(ends[1], "b").where("a_to != b_to")
                        .select(F.least("a_to", "b_to").alias("a"), F.greatest("a_to", "b_to").alias("b")).distinct(),
                        "links")
    if not steps:
        return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
    found = steps[0].select("node", F.col("to").alias("root"))
    for step in steps[1:]:
        found = found.join(step.select(F.col("node").alias("root"), "to"), "root", "left").select(
            "node", F.coalesce("to", "root").alias("root"))
    return found
