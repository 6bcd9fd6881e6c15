"""Connected components of a large link table, without gathering links anywhere.

Every pass turns the links of a node towards the smallest node that it can see
(first among all neighbours, then among the smaller ones), until each component
is a star around its smallest node.  Passes grow with the logarithm of a
component's length.  Each pass is written to the checkpoint folder, so lineage
stays short and a lost executor costs one pass at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from sluice.session import ensure_checkpoint_dir


def _towards_smallest(links: DataFrame, larger_only: bool) -> DataFrame:
    """Links ``(a, b)`` with ``a > b``; each node's neighbours are tied to its smallest one."""
    both = links if larger_only else links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    smallest = both.groupBy("a").agg(F.min("b").alias("m")).withColumn("m", F.least("a", "m"))
    moved = both.join(smallest, "a").select(F.col("b").alias("v"), "a", "m")
    if larger_only:  # the node itself goes to its smallest neighbour as well
        out = moved.select("v", "m").unionByName(smallest.select(F.col("a").alias("v"), "m"))
    else:
        out = moved.where("v > a").select("v", "m").unionByName(smallest.where("m < a").select(F.col("a").alias("v"), "m"))
    return out.where("v != m").select(F.col("v").alias("a"), F.col("m").alias("b")).distinct()


def components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links (a, b)``.

    ``component`` is the smallest node that can be reached.  Null ends and links
    of a node to itself are no links; direction and repeats do not matter.
    """
    ensure_checkpoint_dir(links.sparkSession)
    ends = links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    stars = ends.distinct().checkpoint()
    before = None
    while True:
        stars = _towards_smallest(_towards_smallest(stars, False), True).checkpoint()
        now = stars.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    return stars.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        stars.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    )
