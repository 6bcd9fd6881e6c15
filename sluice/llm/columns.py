"""Small helpers shared by the operators of this package."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
import pyarrow.compute
from pyspark.sql import Column, DataFrame, functions as F

from sluice.session import fresh_path

#: Text handled at once by a Python task; batches are cut so that neither many
#: rows nor a few very long ones fill a worker's memory.
CHUNK_BYTES = 8 << 20


def id_and_text(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``(id, text)`` of each row; a null text is the empty text.

    Only these two columns go on, so other columns of the input may have any
    name, also names that an operator uses for its results.
    """
    return docs.select(F.col(f"`{id_col}`").alias("id"), F.coalesce(F.col(f"`{text_col}`").cast("string"), F.lit("")).alias("text"))


def numbered(docs: DataFrame, name: str) -> DataFrame:
    """``docs`` with a number of its own for each row in the column ``name``.

    The rows are written to the session's shared folder, as numbers given anew by
    each reading of the input could differ.  A written table is compressed, which
    a checkpoint is not.
    """
    path = fresh_path(docs.sparkSession, "numbered-rows")
    docs.withColumn(name, F.monotonically_increasing_id()).write.option("compression", "zstd").parquet(path)
    return docs.sparkSession.read.parquet(path)


def ascii_words(text: Column) -> Column:
    """Words between ASCII white space; no empty words."""
    return F.filter(F.split(text, "[\\x20\\x09-\\x0D]+"), lambda w: w != "")


def chunks(batches: Iterable[pa.RecordBatch], column: str = "text", limit: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``limit`` bytes of ``column`` (one row at least)."""
    for batch in batches:
        start = size = 0
        for i, n in enumerate(pa.compute.binary_length(batch.column(column)).to_pylist()):
            if size and size + (n or 0) > limit:
                yield batch.slice(start, i - start)
                start, size = i, 0
            size += n or 0
        if batch.num_rows > start:
            yield batch.slice(start)
