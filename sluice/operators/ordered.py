"""Look back or ahead in the order of each key, however many rows one key has.

A plain window over a key puts all of its rows into one task.  Here a key's rows
are cut into blocks of their order, a calendar day for example.  Each block is
searched by itself; what it needs from its neighbours comes from a summary with
one row per block.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F


def nearest(
    df: DataFrame, by: Sequence[str], order: Sequence[str], value: Column, out: str, block: Column,
    own: bool = False, ahead: bool = False,
) -> DataFrame:
    """Add ``out``: the closest non-NULL ``value`` before each row of the same key.

    ``own`` starts with the row itself, ``ahead`` looks after it instead.
    ``block`` must rise with ``order``; it and the ``by`` columns are not NULL.
    """
    df = df.withColumns({"__value": value, "__block": block})
    place = F.struct(*order)
    closest = (F.min_by if ahead else F.max_by)("__value", F.when(F.col("__value").isNotNull(), place))
    way = (lambda c: F.col(c).desc()) if ahead else F.col
    blocks = df.groupBy(*by, "__block").agg(closest.alias("__closest"))
    others = Window.partitionBy(*by).orderBy(way("__block")).rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select(*by, "__block", F.last("__closest", True).over(others).alias("__carried"))
    inside = Window.partitionBy(*by, "__block").orderBy(*map(way, order)).rowsBetween(Window.unboundedPreceding, 0 if own else -1)
    found = F.coalesce(F.last("__value", True).over(inside), "__carried")
    return df.join(blocks, [*by, "__block"]).withColumn(out, found).drop("__value", "__block", "__carried")
