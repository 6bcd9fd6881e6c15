"""Word counts, joins, grouped maxima and top-n, all as built-in expressions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F

from sluice.functions.text import tokens

# Paths through one hub that are made in one task.
PATHS_PER_BLOCK = 1_000_000


def tokenize(df: DataFrame, col: str, keep: Sequence[str] = (), word: str = "word", pos: str | None = None) -> DataFrame:
    """One row per token of ``col``; ``pos`` names a 0-based position column."""
    if pos is None:
        return df.select(*keep, F.explode(tokens(col)).alias(word))
    return df.select(*keep, F.posexplode(tokens(col)).alias(pos, word))


def word_count(df: DataFrame, col: str, by: Sequence[str] = ()) -> DataFrame:
    """``(by..., word, count)``: occurrences of each token.

    The count is partially aggregated before the shuffle, so a very frequent
    word costs one row per map task, not one per occurrence.
    """
    words = tokenize(df, col, keep=by)
    return words.groupBy(*by, "word").agg(F.count(F.lit(1)).alias("count"))


def two_hop(edges: DataFrame, child: str = "child", parent: str = "parent", paths_per_block: int = PATHS_PER_BLOCK) -> DataFrame:
    """``(grandchild, grandparent)`` for every path a -> b -> c of two edges.

    Bag semantics: repeated edges multiply paths, and a 2-cycle x -> y -> x
    yields (x, x).  The children of a hub are dealt into blocks of about
    ``paths_per_block`` paths, each of which meets all of the hub's parents, so a hub
    with many of both spans many tasks.
    """
    a = edges.select(F.col(child).alias("grandchild"), F.col(parent).alias("_mid"))
    b = edges.select(F.col(child).alias("_mid"), F.col(parent).alias("grandparent"))
    ends = a.select("_mid", F.lit(1).alias("below"), F.lit(0).alias("above")).unionByName(b.select("_mid", F.lit(0).alias("below"), F.lit(1).alias("above")))
    paths = F.sum("below").cast("double") * F.sum("above")
    hubs = ends.groupBy("_mid").agg(F.ceil(paths / paths_per_block).cast("int").alias("_blocks")).where("_blocks > 1")
    blocks = F.coalesce("_blocks", F.lit(1))
    dealt = a.join(hubs, "_mid", "left").select("grandchild", "_mid", F.pmod(F.xxhash64("grandchild"), blocks).cast("int").alias("_block"))
    met = b.join(hubs, "_mid", "left").select("_mid", "grandparent", F.explode(F.sequence(F.lit(0), blocks - 1)).alias("_block"))
    return dealt.join(met, ["_mid", "_block"]).select("grandchild", "grandparent")


def equi_join(
    left: DataFrame, right: DataFrame, left_on: str, right_on: str, select: Sequence[Column | str]
) -> DataFrame:
    """Inner equi-join with bag semantics, then a projection (keys dropped)."""
    return left.join(right, left[left_on] == right[right_on], "inner").select(*select)


def group_max(df: DataFrame, by: Sequence[str], value: str, out: str) -> DataFrame:
    """Largest ``value`` per group; partially aggregated before the shuffle."""
    return df.groupBy(*by).agg(F.max(value).alias(out))


def top_n(df: DataFrame, by: Sequence[str], order: Sequence[Column], n: int = 10, rank: str = "rank") -> DataFrame:
    """The first ``n`` rows of every group under ``order`` (ties broken by it).

    Planned as a window-group limit, so every map task keeps at most ``n``
    rows per group before the shuffle; a hot group costs no more than others.
    """
    w = Window.partitionBy(*by).orderBy(*order)
    return df.withColumn(rank, F.row_number().over(w)).filter(F.col(rank) <= n)
