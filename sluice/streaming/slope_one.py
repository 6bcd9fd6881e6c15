"""Slope One deviations kept current as ratings arrive.

State is two logs written per micro-batch (overwrite, so a replayed batch
replaces itself): the batch's preference maxima, and the batch's changes to
the per-pair sums ``sum_u (r(u,j) - r(u,i))`` and co-rater counts, with ``j < i``.
A preference is the largest rating of a pair, so it only rises.  When it rises or
appears, it meets the other items of its user once, and only these pairs
move.  The current deviation table is the sum of all changes, at any batch
boundary equal to the deviations computed on all ratings so far.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from sluice.operators.slope_one import ITEMS_PER_BLOCK, mirrored
from sluice.streaming.tables import BATCH_COLUMN, read_log, run_available, write_batch

_PREFS = "user_id bigint, item_id bigint, rating double"
_DELTAS = "item_j bigint, item_i bigint, dsum double, dcount bigint"


def _changes(changed: DataFrame, now: DataFrame) -> DataFrame:
    """What each changed preference does to the pairs with the user's other items.

    ``changed`` and ``now`` hold ``(user_id, item_id, rating, old)``, the latter all
    items of the users concerned.  The changed items of a user are dealt into
    blocks of about ``ITEMS_PER_BLOCK``, each of which meets all of the user's items.
    """
    n_blocks = F.ceil(F.count("*") / ITEMS_PER_BLOCK).cast("int").alias("blocks")
    blocks = changed.groupBy("user_id").agg(n_blocks)
    ours = changed.join(blocks, "user_id").select(
        "user_id", F.pmod(F.hash("item_id"), "blocks").alias("block"), F.col("item_id").alias("c"), F.col("rating").alias("r_c"), F.col("old").alias("o_c")
    )
    others = now.join(blocks, "user_id").select("user_id", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"), "item_id", "rating", "old")
    rose = F.col("old").isNull() | (F.col("rating") > F.col("old"))
    # A pair of two changed items is met from both sides and counts from one.
    pairs = ours.join(others, ["user_id", "block"]).where((F.col("c") < F.col("item_id")) | (F.col("c") > F.col("item_id")) & ~rose)
    before = F.col("o_c") - F.col("old")
    change = F.col("r_c") - F.col("rating") - F.coalesce(before, F.lit(0.0))
    return pairs.select(
        F.least("c", "item_id").alias("item_j"), F.greatest("c", "item_id").alias("item_i"),
        F.when(F.col("c") < F.col("item_id"), change).otherwise(-change).alias("dsum"),
        before.isNull().cast("long").alias("dcount"),
    )


def apply_batch(spark: SparkSession, batch: DataFrame, batch_id: int, prefs_log: str, deltas_log: str) -> None:
    """Fold one batch of raw ratings into the preference and deviation logs."""
    fresh = batch.filter(F.col("rating").isNotNull()).groupBy("user_id", "item_id").agg(F.max("rating").alias("rating"))
    write_batch(fresh, prefs_log, batch_id)
    log = read_log(spark, prefs_log, _PREFS)
    users = log.filter(F.col(BATCH_COLUMN) == batch_id).select("user_id").distinct()
    earlier = F.col(BATCH_COLUMN) < batch_id
    now = (
        log.filter(F.col(BATCH_COLUMN) <= batch_id).join(users, "user_id", "left_semi").groupBy("user_id", "item_id")
        .agg(F.max("rating").alias("rating"), F.max(F.when(earlier, F.col("rating"))).alias("old"))
    )
    changed = now.where(F.col("old").isNull() | (F.col("rating") > F.col("old")))
    summed = _changes(changed, now).groupBy("item_j", "item_i").agg(F.sum("dsum").alias("dsum"), F.sum("dcount").alias("dcount"))
    write_batch(summed, deltas_log, batch_id)


def deviations(spark: SparkSession, deltas_log: str) -> DataFrame:
    """The current deviation table ``(item_j, item_i, dev, support)``."""
    d = read_log(spark, deltas_log, _DELTAS).groupBy("item_j", "item_i").agg(
        F.sum("dsum").alias("s"), F.sum("dcount").alias("support")
    )
    return mirrored(d.select("item_j", "item_i", (F.col("s") / F.col("support")).alias("dev"), "support"))


def incremental_deviations(spark: SparkSession, source: str, state: str, checkpoint: str, files_per_batch: int = 1000) -> DataFrame:
    """Run the rating stream in ``source`` and return the current deviations."""
    schema = "user_id bigint, item_id bigint, rating double, ts bigint"
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(source)

    def handle(df: DataFrame, batch_id: int) -> None:
        apply_batch(spark, df, batch_id, f"{state}/prefs", f"{state}/deltas")

    run_available(stream.writeStream.foreachBatch(handle), checkpoint)
    return deviations(spark, f"{state}/deltas")
