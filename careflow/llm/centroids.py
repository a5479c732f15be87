"""Clustering of long vectors around centroids, with the components spread over tasks.

Vectors are cut into blocks of columns. A task holds one block of some thousand vectors and needs only that
slice of the centroids: it computes its exact share of each distance. Adding the shares of all blocks gives
the distances, and each block then moves its own slice of the centroids.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import RDD, TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from careflow.llm.storage import stored

CHUNK = 4096  # vectors whose distances are added up together
LARGEST = 1 << 27  # of a component; squared distances of up to 64 of them fit 64 bits


def _cut(vectors: DataFrame, size: int, width: int) -> DataFrame:
    """(block, chunk, kind, part, ids): a block of columns of up to CHUNK vectors, packed in the smallest type."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk = TaskContext.get().partitionId() << 32
        for batch in batches:
            for start in range(0, batch.num_rows, CHUNK):
                some = batch.slice(start, CHUNK)
                values = some.column(1).flatten().to_numpy(zero_copy_only=False).reshape(-1, size)
                least = min(values.min(), -values.max() - 1)  # a type that holds it holds all values
                if least < -LARGEST:
                    raise ValueError(f"a component lies beyond {LARGEST}, so distances could exceed 64 bits")
                kind = np.min_scalar_type(least)
                parts = [np.ascontiguousarray(values[:, a: a + width].astype(kind)).tobytes()
                         for a in range(0, size, width)]
                ids = [some.column(0).to_pylist()] + [None] * (len(parts) - 1)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(range(len(parts)), pa.int32()), pa.array([chunk] * len(parts), pa.int64()),
                     pa.array([kind.str] * len(parts)), pa.array(parts, pa.binary()), pa.array(ids, pa.list_(pa.int64()))],
                    ["block", "chunk", "kind", "part", "ids"])
                chunk += 1
    return vectors.mapInArrow(run, "block int, chunk long, kind string, part binary, ids array<long>")


def _matrix(kind: str, part: bytes, width: int) -> np.ndarray:
    return np.frombuffer(part, kind).reshape(-1, width).astype(np.int64)


def _share(values: np.ndarray, centroids: np.ndarray, blocks: int) -> np.ndarray:
    """One block's share of each squared distance; small numbers travel as 32 bits if their sum fits these."""
    share = np.stack([((values - c) ** 2).sum(axis=1) for c in centroids], axis=1)
    return share.astype(np.int32) if share.max() < 2**31 // blocks else share


def _nearest(parts: RDD, slices: list[np.ndarray]) -> RDD:
    """(chunk, (cluster of each vector, squared distance)); the smaller number wins a tie."""
    known = [parts.context.broadcast(s) for s in slices]  # a task fetches only the slices it needs

    def share(r):
        centroids = known[r.block].value
        return r.chunk, _share(_matrix(r.kind, r.part, centroids.shape[1]), centroids, len(known))
    return parts.map(share).reduceByKey(np.add, max(1, parts.getNumPartitions())).mapValues(
        lambda d: (d.argmin(axis=1).astype(np.int32), d.min(axis=1)))


def _moved(parts: RDD, nearest: RDD, slices: list[np.ndarray]) -> list[np.ndarray]:
    """Each block's slice of the new centroids: the mean of their vectors, rounded down; empty ones stay."""
    k, widths = len(slices[0]), [s.shape[1] for s in slices]

    def sums(pair):
        clusters, (block, kind, part) = pair
        values = _matrix(kind, part, widths[block])
        total = np.zeros((k, values.shape[1] + 1), np.int64)  # the last column counts the vectors
        np.add.at(total, clusters, np.column_stack([values, np.ones(len(values), np.int64)]))
        return block, total

    shards = parts.map(lambda r: (r.chunk, (r.block, r.kind, r.part)))
    total = dict(nearest.mapValues(lambda n: n[0]).join(shards, max(1, parts.getNumPartitions())).values().map(sums)
                 .reduceByKey(np.add, len(slices)).collect())  # as large as the centroids
    return [np.where(total[b][:, -1:] > 0, total[b][:, :-1] // np.maximum(total[b][:, -1:], 1), old)
            if b in total else old for b, old in enumerate(slices)]


def first_vectors(vectors: DataFrame, k: int, order: Column) -> list[list[int]]:
    """The k vectors that come first in an order of their own, to start from; fewer if there are fewer."""
    return [list(r.vector) for r in vectors.orderBy(order, "vector").limit(k).collect()]


def clusters(vectors: DataFrame, start: list[list[int]], *, rounds: int = 3,
             width: int = 32) -> tuple[DataFrame, list[list[int]]]:
    """(id, cluster, distance) of each of `vectors`, and the final centroids.

    `vectors` has a long id and a vector of whole numbers, all as long as the centroids in `start`. Each round
    assigns every vector to the nearest centroid (squared distance; ties: the smaller number), then moves each
    centroid to the mean of its vectors, rounded down. Centroids without vectors stay. Repeated rows count as
    often as they stand. Blocks hold `width` columns. Only centroids pass through the driver. Without vectors to
    start from the result is empty; a component beyond LARGEST is an error.
    """
    spark = vectors.sparkSession
    if not start:
        return spark.createDataFrame([], "id long, cluster int, distance long"), []
    size = len(start[0])
    cut = stored(_cut(vectors.select("id", "vector"), size, width), "vector-blocks")
    parts = cut.select("block", "chunk", "kind", "part").rdd
    slices = [np.array(start, np.int64)[:, a: a + width] for a in range(0, size, width)]
    for _ in range(rounds):
        slices = _moved(parts, _nearest(parts, slices), slices)
    rows = _nearest(parts, slices).map(lambda n: (n[0], n[1][0].tolist(), n[1][1].tolist()))
    nearest = spark.createDataFrame(rows, "chunk long, cluster array<int>, distance array<long>")
    found = cut.where("block = 0").select("chunk", "ids").join(nearest, "chunk").select(
        F.inline(F.arrays_zip(F.col("ids").alias("id"), "cluster", "distance")))
    return found.toDF("id", "cluster", "distance"), np.hstack(slices).tolist()
