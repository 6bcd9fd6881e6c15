"""Slope One collaborative filtering (Lemire and Maclachlan, 2005).

``dev(j, i)`` is the mean of ``r(u, j) - r(u, i)`` over users who rated both.
A user's predicted rating of an unrated item ``j`` averages
``r(u, i) + dev(j, i)`` over the items ``i`` they rated, weighted by the
number of co-raters (``support``) or not.

Scale notes: deviations are sums over the item pairs of each user, made as
matrix products of users with items; their table is bounded by the square of
the number of items, however many users there are.  See
:func:`predict_ratings` for the grid that predictions are made in.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from sluice.operators.relational import top_n

# Items of one user that meet those of another block in one join key.
ITEMS_PER_BLOCK = 500
# Items in one block of the product that sums the differences of item pairs.
PRODUCT_ITEMS = 1000
# With more blocks than this, most products would be of items with no user in common.
PRODUCT_BLOCKS = 32
# Ratings of the users that meet in one such product, about, and users multiplied at once.
PRODUCT_RATINGS = 10_000_000
PRODUCT_USERS = 1000
# A user with a smaller share of a product's pairs has them summed one by one, which is then faster.
PRODUCT_SHARE = 1 / 400
# Pairs of items that leave a product at once.
OUTPUT_ROWS = 100_000
# Deviations in one cell of the prediction grid, about, ratings that meet them there, and users scored at once.
CELL_ENTRIES = 2_000_000
CELL_RATINGS = 2_000_000
CELL_USERS = 500
# A user who rated a smaller share of the items has only their deviations read, which is then faster than a product.
CELL_SHARE = 1 / 40
# Fewest items scored in one cell, however many there are.
CELL_ITEMS = 100
# Items recommended to each user.
RECOMMENDED = 10
# Scores that differ by less may be ties.
TIE = 1e-8


def preferences(ratings: DataFrame, user: str = "user_id", item: str = "item_id", rating: str | None = "rating") -> DataFrame:
    """``(user_id, item_id, rating)``: one preference per rated pair, the largest rating.

    Without a rating column every present pair gets 1.0.
    """
    if rating is None:
        return ratings.select(F.col(user).alias("user_id"), F.col(item).alias("item_id")).distinct().withColumn(
            "rating", F.lit(1.0)
        )
    return (
        ratings.filter(F.col(rating).isNotNull())
        .groupBy(F.col(user).alias("user_id"), F.col(item).alias("item_id"))
        .agg(F.max(rating).alias("rating"))
    )


def item_deviations(prefs: DataFrame, min_support: int = 1) -> DataFrame:
    """``(item_j, item_i, dev, support)`` for every ordered pair of co-rated items.

    Each pair is summed once and then mirrored.  The sums are products of matrices;
    only a catalogue too wide for these has the pairs of each user made in a join.
    """
    prefs = prefs.where("user_id IS NOT NULL AND item_id IS NOT NULL")
    size = prefs.agg(F.count_distinct("item_id").alias("items"), F.count("*").alias("rows")).first()
    blocks = ceil(size["items"] / PRODUCT_ITEMS) or 1
    sums = _multiplied(prefs, blocks, ceil(size["rows"] / PRODUCT_RATINGS) or 1) if blocks <= PRODUCT_BLOCKS else _paired(prefs)
    once = (
        sums.groupBy("item_j", "item_i")
        .agg((F.sum("difference") / F.sum("n")).alias("dev"), F.sum("n").alias("support"))
        .filter(F.col("support") >= min_support)
    )
    return mirrored(once)


def _paired(prefs: DataFrame) -> DataFrame:
    """``(item_j, item_i, difference, n)`` for both items of each user, pair by pair.

    A user's items are dealt into blocks of about ``ITEMS_PER_BLOCK`` and the pairs
    of each two blocks are a join key of their own, so a user with very many ratings
    is spread over many tasks.
    """
    n_blocks = F.ceil(F.count("*") / ITEMS_PER_BLOCK).cast("int").alias("n_blocks")
    dealt = prefs.join(prefs.groupBy("user_id").agg(n_blocks), "user_id")
    dealt = dealt.withColumn("block", F.pmod(F.hash("item_id"), "n_blocks"))
    every = F.explode(F.sequence(F.lit(0), F.col("n_blocks") - 1))
    a = dealt.select("user_id", F.col("item_id").alias("item_j"), F.col("rating").alias("r_j"), F.col("block").alias("block_j"), every.alias("block_i"))
    b = dealt.select("user_id", F.col("item_id").alias("item_i"), F.col("rating").alias("r_i"), F.col("block").alias("block_i"), every.alias("block_j"))
    pairs = a.join(b, ["user_id", "block_j", "block_i"]).filter(F.col("item_j") < F.col("item_i"))
    return pairs.select("item_j", "item_i", (F.col("r_j") - F.col("r_i")).cast("double").alias("difference"), F.lit(1).cast("long").alias("n"))


def _multiplied(prefs: DataFrame, blocks: int, groups: int) -> DataFrame:
    """The sums of :func:`_paired` over ``groups`` of users, for each two of ``blocks`` of items.

    A task has one group of users and two blocks.  It takes about ``PRODUCT_USERS`` users
    at once, so what it holds does not depend on their number.
    """
    # An unpartitioned window: there are at most PRODUCT_BLOCKS * PRODUCT_ITEMS items.
    items = prefs.select("item_id").distinct().withColumn("number", F.row_number().over(Window.orderBy("item_id")) - 1)
    user = F.xxhash64("user_id")
    parts = ceil(prefs.agg(F.approx_count_distinct("user_id")).first()[0] / groups / PRODUCT_USERS) or 1
    entry = F.struct((F.col("number") % PRODUCT_ITEMS).alias("at"), F.col("rating").cast("double").alias("rating"))
    own = prefs.join(F.broadcast(items), "item_id").groupBy("user_id", F.floor(F.col("number") / PRODUCT_ITEMS).cast("int").alias("block")).agg(F.collect_list(entry).alias("own"))
    dealt = own.select("user_id", "block", "own.at", "own.rating", F.pmod(user, F.lit(groups)).cast("int").alias("group"), F.pmod(F.hash(user), F.lit(parts)).alias("part"))
    cells = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))).withColumns({"a": F.least("block", "other"), "b": F.greatest("block", "other")})
    cell = F.col("group") * (blocks * (blocks + 1) // 2) + (F.col("b") * (F.col("b") + 1) / 2).cast("int") + F.col("a")
    cells = cells.select(cell.alias("cell"), "part", "a", "b", "block", "at", "user_id", "rating")
    sums = _each_alone(cells, groups * blocks * (blocks + 1) // 2, "part").mapInArrow(_differences_of_cell(PRODUCT_ITEMS), "j int, i int, difference double, n long")
    names = [F.broadcast(items.select(F.col("item_id").alias(f"item_{x}"), F.col("number").alias(x))) for x in "ji"]
    return sums.join(names[0], "j").join(names[1], "i").select("item_j", "item_i", "difference", "n")


def _each_alone(cells: DataFrame, n: int, order: str) -> DataFrame:
    """``cells`` with each of ``n`` cells in a partition of its own, sorted by ``order``."""
    return cells.repartitionById(n, F.col("cell")).sortWithinPartitions(order)


def _parts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows of each ``part``, by which they are sorted."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        part = batch.column("part").to_numpy()
        for start, end in pairwise([0, *(np.flatnonzero(np.diff(part)) + 1), len(part)]):
            if held and start < end and held[0].column("part")[0].as_py() != part[start]:
                yield pa.Table.from_batches(held)
                held = []
            if start < end:
                held.append(batch.slice(start, end - start))
    if held:
        yield pa.Table.from_batches(held)


def _lists(column: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """The values of all lists side by side, and where each list starts and ends."""
    ends = np.concatenate(([0], np.cumsum(column.value_lengths().to_numpy())))
    return column.flatten().to_numpy(zero_copy_only=False), ends


def _add_pairs(sums: np.ndarray, user: np.ndarray, rating: np.ndarray, sides: tuple[np.ndarray, np.ndarray], at: np.ndarray) -> None:
    """Add the differences and the number of all pairs that each user has between two sides, one by one."""
    j, i = (np.flatnonzero(side) for side in sides)
    i = i[np.argsort(user[i], kind="stable")]
    first, last = (np.searchsorted(user[i], user[j], side) for side in ("left", "right"))
    n = last - first
    i = i[np.arange(n.sum()) + np.repeat(first - np.cumsum(n) + n, n)]
    j = np.repeat(j, n)
    width = sums.shape[1]
    pair = at[j] * width + at[i]
    sums[0] += np.bincount(pair, rating[j] - rating[i], width * width).reshape(width, width)
    sums[1] += np.bincount(pair, minlength=width * width).reshape(width, width)


def _differences_of_cell(width: int) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Summed differences and co-raters of the items of block ``a`` with those of block ``b``."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n = None
        for rows in _parts(batches):
            if n is None:
                a, b = rows["a"][0].as_py(), rows["b"][0].as_py()
                difference, n = sums = np.zeros((2, width, width))
            rows = rows.combine_chunks()
            (at, ends), rating = _lists(rows["at"].chunk(0)), _lists(rows["rating"].chunk(0))[0]
            user = np.repeat(np.unique(rows["user_id"].to_numpy(), return_inverse=True)[1], np.diff(ends))
            block = np.repeat(rows["block"].to_numpy(), np.diff(ends))
            n_j, n_i = (np.bincount(user[block == side], minlength=user.max() + 1) for side in (a, b))
            few = (n_j * n_i < PRODUCT_SHARE * width * width)[user]
            _add_pairs(sums, user[few], rating[few], (block[few] == a, block[few] == b), at[few])
            if few.all():
                continue
            user, rating, block, at = np.unique(user[~few], return_inverse=True)[1], rating[~few], block[~few], at[~few]
            odd = np.unique(user[~np.isfinite(rating)])  # a product would carry NaN to items they did not rate
            plain = np.where(np.isin(user, odd), 0.0, rating)
            dense = []
            for side in (a, b) if a != b else (a,):
                own = block == side
                rated, values = np.zeros((2, user.max() + 1, width))
                rated[user[own], at[own]] = 1.0
                values[user[own], at[own]] = plain[own]
                dense.append((rated, values))
            (rated_j, values_j), (rated_i, values_i) = dense[0], dense[-1]
            n += rated_j.T @ rated_i
            ahead = values_j.T @ rated_i
            difference += ahead - (ahead.T if a == b else rated_j.T @ values_i)
            for one in odd:
                j, i = ((user == one) & (block == side) for side in (a, b))
                difference[np.ix_(at[j], at[i])] += np.subtract.outer(rating[j], rating[i])
        if n is not None:
            j, i = np.nonzero(np.triu(n, 1) if a == b else n)
            for some in np.array_split(np.arange(len(j)), len(j) // OUTPUT_ROWS + 1):
                x, y = j[some], i[some]
                columns = (x + a * width).astype("int32"), (y + b * width).astype("int32"), difference[x, y], n[x, y].astype("int64")
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["j", "i", "difference", "n"])

    return run


def mirrored(once: DataFrame) -> DataFrame:
    """Deviations of unordered pairs, in both orders."""
    both = F.array(
        F.struct("item_j", "item_i", "dev"),
        F.struct(F.col("item_i").alias("item_j"), F.col("item_j").alias("item_i"), (-F.col("dev")).alias("dev")),
    )
    return once.select(F.inline(both), "support")


def predict_for(wanted: DataFrame, prefs: DataFrame, devs: DataFrame) -> DataFrame:
    """Add ``predicted``, the weighted score, to the ``(user_id, item_id)`` rows of ``wanted``.

    Only the terms of these rows are made.  NULL where no deviation is known.
    """
    rated = prefs.select("user_id", F.col("item_id").alias("item_i"), F.col("rating").alias("r_i"))
    asked = wanted.select("user_id", F.col("item_id").alias("item_j"))
    terms = asked.join(rated, "user_id").join(devs, ["item_j", "item_i"])
    total = F.sum(F.col("support") * (F.col("r_i") + F.col("dev")))
    scores = terms.groupBy("user_id", F.col("item_j").alias("item_id")).agg((total / F.sum("support")).alias("predicted"))
    return wanted.join(scores, ["user_id", "item_id"], "left")


class _KnownItems:
    """The deviations of a cell as a table: per rated item its supports, then its weighted deviations."""

    def __init__(self, rows: pa.Table, weighted: bool):
        rows = rows.combine_chunks()
        (item_i, ends), dev = _lists(rows["items"].chunk(0)), _lists(rows["value"].chunk(0))[0]
        self.items_i, at_i = np.unique(item_i, return_inverse=True)
        item_j = rows["item_j"].to_numpy()
        order = np.argsort(item_j)
        self.items_j, self.names = item_j[order], rows["item_j"].chunk(0).take(pa.array(order))
        at_j = np.repeat(np.argsort(order), np.diff(ends))
        self.terms = np.zeros((len(self.items_i), 2 * len(order)))
        support = _lists(rows["support"].chunk(0))[0] if weighted else np.ones(len(dev))
        self.terms[at_i, at_j], self.terms[at_i, at_j + len(order)] = support, support * dev
        # A product would carry NaN to users who did not rate the item.
        self.many = CELL_SHARE * len(self.items_i) if np.isfinite(self.terms).all() else np.inf

    def scores(self, users: pa.RecordBatch, best: int | None) -> pa.RecordBatch:
        """Scores of all items that the users have not rated, or those that can be among their ``best``."""
        (item, ends), rating = _lists(users.column("items")), _lists(users.column("value"))[0]
        width = len(self.items_j)
        weight, total = np.zeros((2, len(users), width))
        row = np.minimum(np.searchsorted(self.items_i, item), len(self.items_i) - 1)
        met = self.items_i[row] == item
        many = np.diff(ends) > self.many
        for n in np.flatnonzero(~many):
            own = slice(ends[n], ends[n + 1])
            known = met[own]
            terms = self.terms[row[own][known]]
            sums = np.stack([np.ones(len(terms)), rating[own][known]]) @ terms
            weight[n], total[n] = sums[0, :width], sums[1, :width] + sums[0, width:]
        step = CELL_ENTRIES // len(self.items_i) or 1
        for some in (np.flatnonzero(many)[k : k + step] for k in range(0, many.sum(), step)):
            rated, values = np.zeros((2, len(some), len(self.items_i)))
            for k, n in enumerate(some):
                own = slice(ends[n], ends[n + 1])
                known = met[own]
                rated[k, row[own][known]], values[k, row[own][known]] = 1.0, rating[own][known]
            sums = rated @ self.terms
            weight[some], total[some] = sums[:, :width], values @ self.terms[:, :width] + sums[:, width:]
        at = np.minimum(np.searchsorted(self.items_j, item), width - 1)
        seen = self.items_j[at] == item
        weight[np.repeat(np.arange(len(users)), np.diff(ends))[seen], at[seen]] = 0.0
        found = weight > 0
        score = np.divide(total, weight, out=np.full_like(total, -np.inf), where=found)
        if best is not None and best < width:
            last = np.partition(score, width - best, axis=1)[:, width - best, None]
            found &= ~(score < last - TIE)  # true for NaN, too
        u = np.repeat(np.arange(len(users)), found.sum(axis=1))
        j = np.broadcast_to(np.arange(width), found.shape)[found]
        return pa.RecordBatch.from_arrays([users.column("user_id").take(pa.array(u)), self.names.take(pa.array(j)), pa.array(score[found])], ["user_id", "item_id", "score"])


def predict_ratings(prefs: DataFrame, devs: DataFrame, weighted: bool = True, best: int | None = None) -> DataFrame:
    """``(user_id, item_id, score)`` for every unrated item with a deviation.

    Scores are a product of the users' ratings with the deviations.  It is made
    in a grid: a cell holds all deviations of some items, meets the ratings of
    some users one by one, and sums its terms where they are made, so only scores
    leave it.  A film that everybody rated is one entry of each user's in any cell,
    and what a cell holds does not grow with the number of users.

    With ``best``, scores that cannot be among a user's ``best`` highest stay in
    their cell; :func:`recommend` finds the same items in the rest.
    """
    size = prefs.agg(F.count_distinct("item_id").alias("items"), F.count("*").alias("rows")).first()
    across = ceil(size["items"] / max(CELL_ITEMS, CELL_ENTRIES // max(size["items"], 1))) or 1
    down = ceil(size["rows"] / CELL_RATINGS) or 1

    def each(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    def dealt(key: str, n: int) -> Column:
        return F.pmod(F.xxhash64(key), F.lit(n)).cast("int")

    ids = {f.name: f.dataType.simpleString() for f in prefs.schema}
    rated = prefs.where("item_id IS NOT NULL").groupBy("user_id").agg(F.collect_list(F.struct("item_id", F.col("rating").cast("double").alias("r"))).alias("own"))
    known = devs.groupBy("item_j").agg(F.collect_list(F.struct("item_i", "dev", F.col("support").cast("double").alias("n"))).alias("own"))
    rated = rated.select("user_id", F.lit(None).cast(ids["item_id"]).alias("item_j"), "own.item_id", "own.r", F.lit(None).cast("array<double>"), F.lit(1).alias("part"), dealt("user_id", down).alias("down"), each(across).alias("across"))
    known = known.select(F.lit(None).cast(ids["user_id"]), "item_j", "own.item_i", "own.dev", "own.n", F.lit(0), each(down).alias("down"), dealt("item_j", across).alias("across"))
    rows = known.union(rated).toDF("user_id", "item_j", "items", "value", "support", "part", "down", "across")
    cells = rows.select((F.col("down") * across + F.col("across")).alias("cell"), *rows.columns[:6])

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, items = [], None
        for batch in batches:
            n = int(np.searchsorted(batch.column("part").to_numpy(), 1))  # deviations come first
            if n:
                held.append(batch.slice(0, n))
            if held and n < len(batch):
                items, held = _KnownItems(pa.Table.from_batches(held), weighted), []
            if items:
                for start in range(n, len(batch), CELL_USERS):
                    yield items.scores(batch.slice(start, CELL_USERS), best)

    return _each_alone(cells, down * across, "part").mapInArrow(score, f"user_id {ids['user_id']}, item_id {ids['item_id']}, score double")


def recommend(scores: DataFrame, n: int = RECOMMENDED) -> DataFrame:
    """``(user_id, rank, item_id, score)``: the ``n`` best scores per user, ties to the lower item.

    Scores are sums in no fixed order, so those equal to nine decimals are ties.
    """
    top = top_n(scores, ["user_id"], [F.round("score", 9).desc(), F.col("item_id")], n)
    return top.select("user_id", F.col("rank").cast("int"), "item_id", "score")
