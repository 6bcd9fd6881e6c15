"""Persistent tables maintained by streaming queries.

A maintained table is a log of micro-batch outputs: batch ``b`` is written to
``<table>/batch_id=b`` with overwrite, so a batch replayed after a failure
replaces its own earlier attempt and is never counted twice.  Stateful
aggregations run in update mode, where every emitted row carries the full
current value of its key; the current table is therefore the row of each key
from the latest batch that touched it.  Together with the query checkpoint
this gives exactly-once results across restarts.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import StreamingQuery

from sluice.sources.tables import read_if_there

BATCH_COLUMN = "batch_id"


def write_batch(df: DataFrame, table: str, batch_id: int) -> None:
    """Idempotently store one micro-batch of a maintained table."""
    df.write.mode("overwrite").parquet(f"{table}/{BATCH_COLUMN}={batch_id}")


def batch_writer(table: str, transform: Callable[[DataFrame], DataFrame] | None = None):
    """A ``foreachBatch`` function that stores each micro-batch in ``table``."""

    def handle(df: DataFrame, batch_id: int) -> None:
        write_batch(transform(df) if transform else df, table, batch_id)

    return handle


def write_new_rows(df: DataFrame, table: str, batch_id: int, keys: Sequence[str], schema: str) -> None:
    """Store the rows whose keys no earlier batch has; one row per key.

    Only earlier batches count, so a replayed batch comes out the same.
    """
    known = read_log(df.sparkSession, table, schema).filter(F.col(BATCH_COLUMN) < batch_id).select(*keys)
    write_batch(df.dropDuplicates(list(keys)).join(known, list(keys), "left_anti"), table, batch_id)


def read_log(spark: SparkSession, table: str, schema: str | None = None) -> DataFrame:
    """All stored batches, with their ``batch_id``; empty if nothing was written."""
    log = read_if_there(spark, table)
    if log is None:
        if schema is None:
            raise FileNotFoundError(table)
        return spark.createDataFrame([], f"{schema}, {BATCH_COLUMN} int")
    return log


SNAPSHOT_COLUMN = "upto"


def _snapshots(table: str) -> str:
    return f"{table}_snapshots"


def _latest_snapshot(spark: SparkSession, table: str) -> tuple[DataFrame | None, int]:
    snaps = read_if_there(spark, _snapshots(table))
    if snaps is None:
        return None, -1
    upto = snaps.agg(F.max(SNAPSHOT_COLUMN)).first()[0]
    if upto is None:
        return None, -1
    base = snaps.filter(F.col(SNAPSHOT_COLUMN) == upto).drop(SNAPSHOT_COLUMN)
    return base.withColumn(BATCH_COLUMN, F.lit(int(upto))), int(upto)


def current(spark: SparkSession, table: str, keys: Sequence[str], schema: str | None = None) -> DataFrame:
    """The current table: per key, the row of the latest batch that emitted it.

    Starts from the newest snapshot written by :func:`compact`, if any, and
    reads only the batches stored after it.
    """
    log = read_log(spark, table, schema)
    base, upto = _latest_snapshot(spark, table)
    if base is not None:
        log = base.unionByName(log.filter(F.col(BATCH_COLUMN) > upto))
    values = [c for c in log.columns if c not in keys and c != BATCH_COLUMN]
    latest = F.max_by(F.struct(*values), F.col(BATCH_COLUMN))
    return log.groupBy(*keys).agg(latest.alias("_v")).select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values])


def compact(spark: SparkSession, table: str, keys: Sequence[str], schema: str | None = None) -> int:
    """Write the current table as a snapshot up to the latest stored batch.

    Later reads start from the snapshot instead of the whole log.  Nothing is
    deleted; a snapshot is written once per batch id (overwrite), so repeating
    a compaction is harmless.  Returns that batch id, or -1 for an empty log.
    """
    log = read_log(spark, table, schema)
    upto = log.agg(F.max(BATCH_COLUMN)).first()[0]
    if upto is None:
        return -1
    snap = current(spark, table, keys, schema)
    snap.write.mode("overwrite").parquet(f"{_snapshots(table)}/{SNAPSHOT_COLUMN}={int(upto)}")
    return int(upto)


def run_available(query_writer, checkpoint: str) -> StreamingQuery:
    """Process everything available now, then stop; resumes from ``checkpoint``."""
    q = query_writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    return q
