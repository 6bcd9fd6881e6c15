"""Evaluation of binary scores: log-likelihood, exact AUC, confusion, entropy.

``label`` is a 0/1 (or NO/YES) column and ``score`` the probability of the
positive class.  Everything is an aggregate or a distributed running total;
no scores are collected.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F

from sluice.operators.numbering import number_rows, running_total

# Log-probabilities are floored here, so ln(0) is a large finite penalty.
LOG_FLOOR = -100.0


def floored_log(p: Column) -> Column:
    """``max(ln p, -100)``; ln of 0 (NULL in Spark) gives -100."""
    return F.greatest(F.coalesce(F.log(p), F.lit(LOG_FLOOR)), F.lit(LOG_FLOOR))


def log_likelihood(positive: Column, score: Column) -> Column:
    """ln(s) for a positive row, ln(1 - s) for a negative one, floored."""
    return F.when(positive, floored_log(score)).otherwise(floored_log(F.lit(1.0) - score))


def auc(df: DataFrame, positive: str, score: str, by: Sequence[str] = ()) -> DataFrame:
    """Exact area under the ROC curve per ``by`` group (Mann-Whitney).

    ``(by..., n_pos, n_neg, auc)``: pairs with the positive scored higher
    count 1, ties count 1/2, over all pairs, no binning.  NULL when a group
    has one class only.  Rows are first reduced to counts per distinct score;
    the negatives below each score come from a running total.
    """
    by = list(by)
    per_score = df.groupBy(*by, score).agg(
        F.count_if(F.col(positive)).alias("_pos"), F.count_if(~F.col(positive)).alias("_neg")
    )
    cum = running_total(per_score, by, [F.col(score)], "_neg", "_neg_upto")
    wins = F.col("_pos") * ((F.col("_neg_upto") - F.col("_neg")) + F.col("_neg") * F.lit(0.5))
    return cum.groupBy(*by).agg(
        F.coalesce(F.sum("_pos"), F.lit(0)).alias("n_pos"),
        F.coalesce(F.sum("_neg"), F.lit(0)).alias("n_neg"),
        F.sum(wins).alias("_wins"),
    ).select(
        *by,
        "n_pos",
        "n_neg",
        F.try_divide(F.col("_wins"), (F.col("n_pos") * F.col("n_neg")).cast("double")).alias("auc"),
    )


def _two_by_two(names: tuple[str, str], second: str, value: str) -> Column:
    """Array of the four (actual, second, value) cells from columns nn, ny, yn, yy."""
    no, yes = names
    cells = [(no, no, "nn"), (no, yes, "ny"), (yes, no, "yn"), (yes, yes, "yy")]
    return F.array(
        *[
            F.struct(F.lit(a).alias("actual"), F.lit(b).alias(second), F.col(c).alias(value))
            for a, b, c in cells
        ]
    )


def confusion(df: DataFrame, positive: str, score: str, threshold: float = 0.5,
              names: tuple[str, str] = ("NO", "YES")) -> DataFrame:
    """``(actual, predicted, n)``: all four cells, predicted positive when score > threshold."""
    pred = F.col(score) > threshold
    act = F.col(positive)
    counts = df.agg(
        F.count_if(~act & ~pred).alias("nn"), F.count_if(~act & pred).alias("ny"),
        F.count_if(act & ~pred).alias("yn"), F.count_if(act & pred).alias("yy"),
    )
    return counts.select(F.inline(_two_by_two(names, "predicted", "n")))


def entropy_matrix(df: DataFrame, positive: str, score: str, names: tuple[str, str] = ("NO", "YES")) -> DataFrame:
    """``(actual, category, mean_log_p)``: per actual class, the mean floored
    ln(1 - s) (category NO) and ln(s) (category YES); NULL for an empty class."""
    act = F.col(positive)
    lp_no = floored_log(F.lit(1.0) - F.col(score))
    lp_yes = floored_log(F.col(score))
    m = df.agg(
        F.avg(F.when(~act, lp_no)).alias("nn"), F.avg(F.when(~act, lp_yes)).alias("ny"),
        F.avg(F.when(act, lp_no)).alias("yn"), F.avg(F.when(act, lp_yes)).alias("yy"),
    )
    return m.select(F.inline(_two_by_two(names, "category", "mean_log_p")))


def smoothed_loglik(
    df: DataFrame,
    order: Sequence[Column],
    value: str,
    warmup: int = 20,
    decay: float = 0.95,
    block: int | None = None,
    halo: int | None = None,
) -> DataFrame:
    """Running diagnostic: mean of the first ``warmup`` values, then
    ``s_k = decay * s_(k-1) + (1 - decay) * x_k``.

    Adds ``k`` (1-based position under ``order``) and ``smoothed``.  The
    sequence is numbered globally and cut into blocks of ``block`` rows; each
    block also receives the ``halo`` rows before it.  Unrolled, the recursion
    is ``s_k = decay^(k-20) s_20 + (1 - decay) sum_i decay^(k-i) x_i``; inside
    a block that sum is ``decay^j`` times a cumulative window sum of
    ``decay^(-j) x``, with ``j`` the position in the block.  The halo follows
    from ``decay``: terms older than it weigh less than 1e-18, below the rounding
    of the sum, however slow the decay.  The block is chosen so that
    ``decay^(-j)`` stays finite; no task holds more than one block and its halo.
    """
    if not 0 < decay < 1:
        raise ValueError("decay must lie between 0 and 1")
    rate = -math.log(decay)
    halo = halo or math.ceil(42 / rate)
    block = block or max(halo, min(5000, int(600 / rate)))
    if not 0 < halo <= block:
        raise ValueError("need 0 < halo <= block")
    numbered = number_rows(df, list(order), "k")
    k = F.col("k")
    b = (k - 1).cast("long")
    own = numbered.withColumn("_block", F.floor(b / block)).withColumn("_halo", F.lit(False))
    spill = (
        numbered.filter((b % block) >= block - halo)
        .withColumn("_block", F.floor(b / block) + 1)
        .withColumn("_halo", F.lit(True))
    )
    rows = own.unionByName(spill)
    j = (k - F.col("_block") * block + halo - 1).cast("double")
    upto = Window.partitionBy("_block").orderBy("k").rowsBetween(Window.unboundedPreceding, 0)
    whole = Window.partitionBy("_block")
    x = F.col(value)
    late = k > warmup
    rows = rows.withColumn("_w", F.sum(F.when(late, F.pow(F.lit(decay), -j) * x).otherwise(F.lit(0.0))).over(upto))
    rows = rows.withColumn("_mean", F.avg(x).over(upto))
    rows = rows.withColumn("_s_warm", F.max(F.when(k == warmup, F.col("_mean"))).over(whole))
    smoothed = (
        F.when(~late, F.col("_mean"))
        .otherwise(
            F.coalesce(F.pow(F.lit(decay), (k - warmup).cast("double")) * F.col("_s_warm"), F.lit(0.0))
            + F.lit(1.0 - decay) * F.pow(F.lit(decay), j) * F.col("_w")
        )
    )
    return rows.filter(~F.col("_halo")).withColumn("smoothed", smoothed).drop(
        "_block", "_halo", "_w", "_mean", "_s_warm"
    )


__all__ = ["auc", "confusion", "entropy_matrix", "floored_log", "log_likelihood", "smoothed_loglik"]
