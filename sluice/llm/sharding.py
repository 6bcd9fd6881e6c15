"""Assign documents to shards of bounded size by extendible hashing.

A shard is the set of rows whose hash starts with certain bits.  All shards start
with as many bits as the total size asks for.  One that exceeds the limit is
split on the next bit, and only that one, until each fits.  The rounds work on the
hashes and sizes of such shards alone; the texts are read once.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from sluice.llm.columns import id_and_text, numbered
from sluice.session import ensure_checkpoint_dir
from sluice.sources.tables import read_table

SHARD_BYTES = 32 << 20


def _bits(*keys: str) -> Column:
    return F.lpad(F.bin(F.xxhash64(*keys)), 64, "0")


def _assign(rows: DataFrame, limit: int) -> DataFrame:
    """``rows`` of ``(id, row, bytes)`` with ``shard``, ``depth`` and ``shard_bytes``."""
    if limit < 1:
        raise ValueError("limit must be at least one byte")
    ensure_checkpoint_dir(rows.sparkSession)
    rows = rows.checkpoint()
    total = rows.agg(F.sum("bytes")).first()[0] or 0
    # At most total / limit ids are too large for one shard.
    large = rows.groupBy("id").agg(F.sum("bytes").alias("all")).where(F.col("all") > limit).select(F.col("id").alias("large"), F.lit(True).alias("spread"))
    bits = F.when(F.col("spread"), _bits("id", "row")).otherwise(_bits("id"))
    active = rows.join(large, F.col("id").eqNullSafe(F.col("large")), "left").select("id", "row", "bytes", bits.alias("bits"))
    depth, done = max(0, (total // limit).bit_length() - 1), []
    while True:
        placed = active.withColumn("shard", F.left("bits", F.lit(depth)))
        sizes = placed.groupBy("shard").agg(F.sum("bytes").alias("shard_bytes"), (F.min("bits") != F.max("bits")).alias("divisible"))
        placed = placed.join(sizes, "shard").withColumn("depth", F.lit(depth)).checkpoint()
        over = (F.col("shard_bytes") > limit) & F.col("divisible")
        done.append(placed.where(~over).select("id", "row", "bytes", "shard", "depth", "shard_bytes"))
        active = placed.where(over).select("id", "row", "bytes", "bits")
        if active.isEmpty():
            return reduce(DataFrame.unionAll, done)
        depth += 1


def assign_shards(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", limit: int = SHARD_BYTES) -> DataFrame:
    """``(id, bytes, shard, depth, shard_bytes)`` for every row.

    ``shard`` is the string of hash bits that its rows share, ``depth`` their number.
    Rows of one id, or without an id, lie in one shard unless they are larger than
    ``limit`` together; then each is placed by a hash of its own.  So only a single
    row that is larger makes a shard exceed ``limit``.  A null text has no bytes.
    """
    rows = id_and_text(docs, id_col, text_col).select("id", F.monotonically_increasing_id().alias("row"), F.octet_length("text").cast("long").alias("bytes"))
    return _assign(rows, limit).drop("row")


def write_shards(docs: DataFrame, path: str, id_col: str = "doc_id", text_col: str = "text", limit: int = SHARD_BYTES) -> None:
    """Write ``docs`` as Parquet with one folder per shard, and the directory of all shards.

    The folders are named ``shard=b<bits>``, with underscores behind ``shard`` if
    ``docs`` has such a column.  The directory lies in ``_directory``, which readers of
    ``path`` pass over.
    """
    folder = "shard"
    while folder in map(str.lower, docs.columns):
        folder += "_"
    rows = numbered(docs, "__row")
    sizes = rows.select(F.col(f"`{id_col}`").alias("id"), F.col("__row").alias("row"), F.coalesce(F.octet_length(F.col(f"`{text_col}`")), F.lit(0)).cast("long").alias("bytes"))
    found = _assign(sizes, limit)
    placed = rows.join(found.select(F.col("row").alias("__row"), F.concat(F.lit("b"), "shard").alias(folder)), "__row").drop("__row")
    placed.repartition(folder).write.partitionBy(folder).parquet(path)
    entries = found.groupBy("shard").agg(F.first("depth").alias("depth"), F.first("shard_bytes").alias("shard_bytes"), F.count("*").alias("n_rows"))
    entries.withColumn("folder", F.concat(F.lit(f"{folder}=b"), "shard")).write.parquet(f"{path}/_directory")


def sharded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The shard of every document, with the shard's size."""
    return assign_shards(read_table(spark, tables_dir, "documents", ["doc_id", "text"])).withColumnRenamed("id", "doc_id")
