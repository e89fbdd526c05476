"""Connected components of a graph held as a table of links.

Two steps alternate until nothing changes. The large star links every larger
neighbour of a node to the node's least neighbour; the small star does so with
the smaller ones. Every step keeps the components and makes the links flatter,
down to one link from each node to its component's least node. No step gathers
a node's neighbours in one place: least neighbours are a grouped minimum, joined
back to the links.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantops.llm.scratch import drop, store


def _relink(links: DataFrame) -> DataFrame:
    """For links ``node, other``: those of ``other`` to the least node at ``node``."""
    least = links.groupBy("node").agg(F.min("other").alias("least"))
    return links.join(least.withColumn("least", F.least("node", "least")), "node")


def _large_star(links: DataFrame) -> DataFrame:
    both = links.unionAll(links.select(F.col("other").alias("node"), F.col("node").alias("other")))
    return (_relink(both).where("other > node")
            .select(F.col("other").alias("node"), F.col("least").alias("other")).distinct())


def _small_star(links: DataFrame) -> DataFrame:
    """Takes links from a node to smaller ones, as the large star makes them."""
    moved = _relink(links)
    return (moved.select(F.inline(F.array(
                F.struct(F.col("other").alias("node"), F.col("least").alias("other")),
                F.struct(F.col("node"), F.col("least").alias("other")))))
            .where("node <> other").distinct())


def components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links`` (``node, other``), least nodes included.

    ``component`` is the least node that can be reached. Repeated links and links of
    a node to itself don't matter; a link without one of its ends is left out.
    """
    current = store(links.where("node <> other").select("node", "other").distinct(), "links")
    known = None
    while True:
        state = current.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first()
        if state == known or not state[0]:
            break
        known, flatter = state, store(_small_star(_large_star(current)), "links")
        drop(current)
        current = flatter
    roots = current.select(F.col("other").alias("node"), F.col("other").alias("component")).distinct()
    return current.select("node", F.col("other").alias("component")).unionAll(roots)
