"""Global numbering 1..n over a total order, without a single-partition window.

A plain ``row_number()`` over an un-partitioned window moves every row into one
task.  Instead the rows are range-partitioned on the full ordering key (ties
are broken by a unique column, so one very frequent value is spread over many
partitions), sorted within each partition, and tagged with their partition and
position.  That tagging is checkpointed to the shared checkpoint folder, so
the partition contents are fixed even if executors are lost and tasks rerun.
The per-partition row counts (one row per partition, a proven small table) are
turned into offsets and broadcast back; a row's number is its partition's
offset plus its position.  With a grouping, the offsets come from a window
partitioned by group over the per-(partition, group) totals.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from sluice.session import ensure_checkpoint_dir

_PID = "__pid"
_MID = "__mid"
_OFFSET = "__offset"
# monotonically_increasing_id puts the partition id in the upper 31 bits and
# the record position within the partition in the lower 33 bits.
_POSITION_BITS = 33


def _partition_offsets(tagged: DataFrame, value: str | None) -> DataFrame:
    """``(pid, offset)``: rows (or ``value`` sums) in all earlier partitions.

    The per-partition totals are one row per partition, bounded by the
    partition count, so they are brought to the driver, summed in order and
    sent back as a small table.
    """
    total = F.count(F.lit(1)) if value == "n" else F.sum(value)
    sizes = sorted((r[0], r[1] or 0) for r in tagged.groupBy(_PID).agg(total).collect())
    running, rows = 0, []
    for pid, size in sizes:
        rows.append((pid, running))
        running += size
    return tagged.sparkSession.createDataFrame(rows, f"{_PID} int, {_OFFSET} long")


def number_rows(
    df: DataFrame,
    order: list[Column],
    name: str = "rank",
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ``name`` = 1..n following ``order``, which must be a total order.

    ``order`` should end in a unique column so that equal leading values are
    spread across partitions.  ``num_partitions`` defaults to
    ``spark.sql.shuffle.partitions``; choose it so that one partition fits in
    a task's memory.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    tagged = (
        df.repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .withColumn(_PID, F.spark_partition_id())
        .withColumn(_MID, F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    offsets = _partition_offsets(tagged, "n")
    position = F.col(_MID) - F.shiftleft(F.col(_PID).cast("long"), _POSITION_BITS)
    return (
        tagged.join(F.broadcast(offsets), _PID)
        .withColumn(name, F.col(_OFFSET) + position + F.lit(1))
        .drop(_PID, _MID, _OFFSET)
    )


def running_total(
    df: DataFrame,
    by: list[str],
    order: list[Column],
    value: str,
    name: str,
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ``name`` = sum of ``value`` over rows of the same ``by`` group up to
    and including this row under ``order`` (a total order within the group).

    Same plan as :func:`number_rows`: range partitions on ``(by, order)``
    (so one large group spans many partitions), per-partition group sums,
    offsets from a window over that small summary, and a window inside each
    partition.  No group is gathered into a single task.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [F.col(c) for c in by] + list(order)
    tagged = df.repartitionByRange(n, *keys).withColumn(_PID, F.spark_partition_id()).checkpoint(eager=True)
    if by:
        sums = tagged.groupBy(_PID, *by).agg(F.sum(value).alias("_s"))
        before = Window.partitionBy(*by).orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
        offsets = sums.select(_PID, *by, F.coalesce(F.sum("_s").over(before), F.lit(0)).alias(_OFFSET))
    else:
        offsets = F.broadcast(_partition_offsets(tagged, value))
    # A null is a group of its own, so the groups are matched null-safely.
    offsets = offsets.withColumnsRenamed({c: f"_of_{c}" for c in [_PID, *by]})
    same_group = [F.col(c).eqNullSafe(F.col(f"_of_{c}")) for c in [_PID, *by]]
    upto = Window.partitionBy(_PID, *by).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    return (
        tagged.withColumn("_local", F.sum(value).over(upto))
        .join(offsets, same_group)
        .withColumn(name, F.col(_OFFSET) + F.col("_local"))
        .drop(_PID, _OFFSET, "_local", *(f"_of_{c}" for c in [_PID, *by]))
    )
