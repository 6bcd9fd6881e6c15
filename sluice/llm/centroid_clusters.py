"""Clusters of integer vectors around centroids, by progressive search in the Walsh-Hadamard transform.

The transform turns integers into integers and multiplies every squared distance
by the number of components, so all comparisons are exact.  Its first
coefficients hold the coarse shape of a vector.  The search adds up squared
coefficient differences from coarse to fine.  A partial sum can only grow: once
it exceeds the whole distance to another centroid, that centroid is out.  What
is left at the end has all of its coefficients compared.

Only the centroids and their sums pass through the driver.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from sluice.session import fresh_path
from sluice.sources.tables import read_table

#: Components from here on are too large for squared distances in 64 bits.
LARGEST = 1 << 27
_PLAIN = 1 << 24  # up to here, so are the sums of squared coefficients
_ROWS = 4096  # searched side by side


def walsh_hadamard(rows: np.ndarray) -> np.ndarray:
    """The transform of each row, by rising number of sign changes."""
    count, size = rows.shape
    width = 1
    while width < size:
        pairs = rows.reshape(count, -1, 2, width)
        rows = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(count, size)
        width *= 2
    signs = np.ones((1, 1), np.int64)
    while len(signs) < size:
        signs = np.kron(np.array([[1, 1], [1, -1]]), signs)
    order = np.argsort((signs[:, 1:] != signs[:, :-1]).sum(axis=1), kind="stable")
    return rows[:, order]


def nearest(rows: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of the nearest centroid of each row (the smallest of equally near ones) and the squared distance."""
    size = rows.shape[1]
    if max(np.abs(rows).max(initial=0), np.abs(centroids).max()) >= _PLAIN:
        rows, centroids = rows.astype(object), centroids.astype(object)
    rows, centroids = walsh_hadamard(rows), walsh_hadamard(centroids)
    sums = np.zeros((len(rows), len(centroids)), rows.dtype)
    possible = np.ones(sums.shape, bool)
    start = 0
    while True:
        end = max(2 * start, min(4, size))
        row, centroid = np.nonzero(possible)
        sums[row, centroid] += ((rows[row, start:end] - centroids[centroid, start:end]) ** 2).sum(axis=1)
        lead = np.where(possible, sums, sums.max(initial=0) + 1).argmin(axis=1)
        whole = sums[np.arange(len(rows)), lead]
        if end == size:
            return lead, (whole // size).astype(np.int64)
        # The whole distance to the centroid that leads so far is the bound for all.
        whole = whole + ((rows[:, end:] - centroids[lead, end:]) ** 2).sum(axis=1)
        possible &= sums <= whole[:, None]
        start = end


def whole_vectors(vectors: DataFrame, id_col: str, vector_col: str, size: int, scale: int) -> DataFrame:
    """``(id, vector)``: vectors of ``size`` components, each times ``scale`` and rounded down.

    Vectors that are null, of another size, or hold a null, NaN, infinite or too
    large component are left out.
    """
    scaled = F.transform(f"`{vector_col}`", lambda x: F.floor(x.cast("double") * scale))

    def fits(x: Column) -> Column:
        return F.coalesce(F.abs(x.cast("double") * scale) < LARGEST, F.lit(False))

    kept = vectors.where((F.size(f"`{vector_col}`") == size) & F.forall(f"`{vector_col}`", fits))
    return kept.select(F.col(f"`{id_col}`").alias("id"), scaled.cast("array<int>").alias("vector"))


def _blocks(batches: Iterable[pa.RecordBatch], size: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    for batch in batches:
        for start in range(0, batch.num_rows, _ROWS):
            part = batch.slice(start, _ROWS)
            yield part, part.column("vector").flatten().to_numpy().astype(np.int64).reshape(-1, size)


def _moved(vectors: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Each centroid at the mean of its vectors, rounded down; one without vectors stays."""
    count, size = centroids.shape

    def add(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((count, size + 1), np.int64)  # the last column counts vectors
        for _, rows in _blocks(batches, size):
            best = nearest(rows, centroids)[0]
            for i in range(count):
                sums[i, :-1] += rows[best == i].sum(axis=0)
            sums[:, -1] += np.bincount(best, minlength=count)
        yield pa.RecordBatch.from_arrays([pa.array(range(count), pa.int32()), pa.array(sums.tolist(), pa.list_(pa.int64()))], ["cluster", "sums"])

    parts = vectors.mapInArrow(add, "cluster int, sums array<long>").select("cluster", F.posexplode("sums").alias("at", "part"))
    sums = np.zeros((count, size + 1), np.int64)
    for cluster, at, total in parts.groupBy("cluster", "at").agg(F.sum("part")).collect():  # one row for each component
        sums[cluster, at] = total
    return np.where(sums[:, -1:] > 0, sums[:, :-1] // np.maximum(sums[:, -1:], 1), centroids)


def cluster_vectors(
    vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", size: int = 64, scale: int = 64, clusters: int = 16, rounds: int = 3, seed: int = 1
) -> tuple[DataFrame, DataFrame]:
    """``(id, cluster, distance)`` of every vector and ``(cluster, centroid, inertia)`` of every cluster that has any.

    Components are multiplied by ``scale`` and rounded down, see :func:`whole_vectors`
    for what is left out.  The centroids start as the vectors whose
    ``<seed>:<id>`` has the smallest SHA-256 and move ``rounds`` times to the mean
    of their vectors, rounded down.  ``distance`` is squared; of equally near
    centroids the smaller number wins.  Repeated rows count each time.  A row
    without an id takes part but starts no cluster unless ids run short.  With fewer vectors
    than ``clusters``, each starts one; without any, both tables are empty.
    """
    if size < 1 or size & (size - 1):
        raise ValueError("the transform needs a power of two of components")
    spark = vectors.sparkSession
    path = fresh_path(spark, "centroid-clusters")
    whole_vectors(vectors, id_col, vector_col, size, scale).write.parquet(f"{path}/vectors")
    whole = spark.read.parquet(f"{path}/vectors")
    starts = whole.orderBy(F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256).asc_nulls_last(), "vector").limit(clusters)
    centroids = np.array([r["vector"] for r in starts.collect()], np.int64).reshape(-1, size)
    for _ in range(rounds if len(centroids) else 0):
        centroids = _moved(whole, centroids)

    def assign(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, rows in _blocks(batches, size):
            best, distance = nearest(rows, centroids)
            yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(best, pa.int32()), pa.array(distance)], ["id", "cluster", "distance"])

    whole.mapInArrow(assign, f"id {whole.schema['id'].dataType.simpleString()}, cluster int, distance long").write.parquet(f"{path}/assigned")
    assigned = spark.read.parquet(f"{path}/assigned")
    centers = spark.createDataFrame([(i, c) for i, c in enumerate(centroids.tolist())], "cluster int, centroid array<long>")
    return assigned, F.broadcast(centers).join(assigned.groupBy("cluster").agg(F.try_sum("distance").alias("inertia")), "cluster")


def clustered_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cluster of every embedding, with the inertia of its cluster and of all and the digest of its centroid."""
    assigned, centers = cluster_vectors(read_table(spark, tables_dir, "embeddings", ["vec_id", "embedding"]))
    total = F.try_sum("inertia").over(Window.partitionBy(F.lit(1)))  # one row for each cluster
    named = centers.select("cluster", F.col("inertia").alias("cluster_inertia"), total.alias("inertia"), F.sha2(F.array_join("centroid", ","), 256).alias("centroid_sha256"))
    return assigned.join(F.broadcast(named), "cluster").select(F.col("id").alias("vec_id"), "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
