"""Exact k-means over vectors that are cut into column blocks.

A task holds some rows' components of one block. It adds up the squared
distances to the same components of all centroids; the blocks' sums are added
per row, and the nearest centroid wins. The choices go back to the blocks,
which average their own components for the next round. All arithmetic is in
whole numbers, so the result does not depend on how the rows are dealt.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from operator import add

import numpy as np
import pyarrow as pa
from pyspark import RDD, TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adplan.llm.tables import partitions, read
from adplan.settings import checkpoint_dir

DIMENSIONS = 64
CLUSTERS = 40
ROUNDS = 5
#: Components become whole numbers of this fraction.
SCALE = 256
#: Components of a vector that one task holds.
BLOCK = 32
#: Below this, squared distances fit 64 bits.
LARGEST = 2**27 / SCALE


def usable(vectors: DataFrame, dimensions: int) -> DataFrame:
    """``vec_id, embedding`` of the vectors with so many components, none of them null, infinite or too large."""
    fits = lambda x: x.isNotNull() & (F.abs(x) < LARGEST)
    rows = vectors.select("vec_id", vectors["embedding"].cast("array<double>").alias("embedding"))
    return rows.where((F.size("embedding") == dimensions) & F.forall("embedding", fits))


def whole_numbers(vectors: np.ndarray) -> np.ndarray:
    return np.floor(vectors * SCALE).astype(np.int64)


def _column_blocks(vectors: DataFrame, dimensions: int) -> DataFrame:
    """``chunk, block, part``: the components of each chunk of rows by block; block -1 has their ids."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = TaskContext.get().partitionId() << 32
        for number, batch in enumerate(batches):
            components = whole_numbers(batch["embedding"].flatten().to_numpy().reshape(-1, dimensions)).astype(np.int32)
            parts = [batch["vec_id"].cast(pa.int64()).to_numpy(), *(components[:, at : at + BLOCK] for at in range(0, dimensions, BLOCK))]
            yield pa.record_batch({
                "chunk": pa.array([first + number] * len(parts), pa.int64()),
                "block": pa.array(range(-1, len(parts) - 1), pa.int32()),
                "part": pa.array([x.tobytes() for x in parts], pa.binary()),
            })

    return vectors.mapInArrow(cut, "chunk long, block int, part binary")


def _partial_distances(components: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Squared distance of each row to each centroid, over these components."""
    found = np.empty((len(components), len(centroids)), np.int64)
    for i, centroid in enumerate(centroids):
        found[:, i] = np.square(components - centroid).sum(1)
    return found.astype(np.int32) if found.max() < 2**24 else found


def _nearest(blocks: RDD, slices: list[np.ndarray]) -> RDD:
    """For each chunk, its rows' nearest centroids and the squared distances."""
    partial = blocks.map(lambda x: (x[0][0], _partial_distances(x[1], slices[x[0][1]])))
    return partial.reduceByKey(add).mapValues(lambda sums: (sums.argmin(1).astype(np.int32), sums.min(1).astype(np.int64)))


def _averages(blocks: RDD, nearest: RDD, slices: list[np.ndarray]) -> list[np.ndarray]:
    """Each block's slice of the centroids after a round; a centroid without rows stays."""

    def total(x: tuple) -> tuple[int, np.ndarray]:
        (_, block), (components, chosen) = x
        members = chosen == np.arange(len(slices[block]))[:, None]
        return block, np.column_stack([members.sum(1), members.astype(np.int64) @ components])

    def average(x: tuple[int, np.ndarray]) -> tuple[int, np.ndarray]:
        block, sums = x
        rows = sums[:, :1]
        return block, np.where(rows > 0, sums[:, 1:] // np.maximum(rows, 1), slices[block])

    chosen = nearest.flatMap(lambda x: [((x[0], block), x[1][0]) for block in range(len(slices))])
    new = blocks.join(chosen, blocks.getNumPartitions()).map(total).reduceByKey(add, len(slices)).map(average)
    return [part for _, part in sorted(new.collect(), key=lambda x: x[0])]


def cluster(vectors: DataFrame, clusters: int = CLUSTERS, rounds: int = ROUNDS, dimensions: int = DIMENSIONS, seed: int = 2) -> DataFrame:
    """``vec_id, cluster, distance, cluster_inertia, inertia, centroid_sha256`` of every vector.

    The first centroids are the vectors whose ``seed:vec_id`` has the smallest
    SHA-256. Vectors that are null, have another number of components or hold
    one that is null, not finite or 524,288 and above take no part. Repeated
    rows count each; equal distances go to the smaller cluster number. With
    fewer vectors than clusters, each starts one. An inertia too large for a
    long is null. Other columns are not read.
    """
    spark = vectors.sparkSession
    checkpoint_dir(spark)
    rows = usable(vectors, dimensions)
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    start = rows.orderBy(order, "embedding").limit(clusters).collect()
    centroids = whole_numbers(np.array([r["embedding"] for r in start]).reshape(-1, dimensions))
    slices = [centroids[:, at : at + BLOCK] for at in range(0, dimensions, BLOCK)]

    stored = _column_blocks(rows, dimensions).checkpoint()
    widths = [part.shape[1] for part in slices]
    blocks = stored.where("block >= 0").rdd.map(lambda r: ((r["chunk"], r["block"]), np.frombuffer(r["part"], np.int32).reshape(-1, widths[r["block"]])))
    blocks = blocks.partitionBy(partitions(spark)).persist()
    for _ in range(rounds if start else 0):
        slices = _averages(blocks, _nearest(blocks, slices), slices)
    found = _nearest(blocks, slices).map(lambda x: (x[0], x[1][0].tobytes(), x[1][1].tobytes()))
    found = spark.createDataFrame(found, "chunk long, cluster binary, distance binary")

    def expand(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = {"vec_id": np.int64, "cluster": np.int32, "distance": np.int64}
        for batch in batches:
            for row in batch.to_pylist():
                yield pa.record_batch({name: np.frombuffer(row[name], kind) for name, kind in kinds.items()})

    ids = stored.where("block < 0").select("chunk", F.col("part").alias("vec_id"))
    labelled = ids.join(found, "chunk").select("vec_id", "cluster", "distance").mapInArrow(expand, "vec_id long, cluster int, distance long").checkpoint()
    blocks.unpersist()
    digests = [hashlib.sha256(",".join(map(str, row)).encode()).hexdigest() for row in np.column_stack(slices).tolist()]
    named = spark.createDataFrame(list(enumerate(digests)), "cluster int, centroid_sha256 string")
    sums = labelled.groupBy("cluster").agg(F.try_sum("distance").alias("cluster_inertia"))
    # One row for each cluster.
    sums = sums.join(named, "cluster").withColumn("inertia", F.try_sum("cluster_inertia").over(Window.partitionBy()))
    return labelled.join(F.broadcast(sums), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def cluster_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clusters of ``embeddings``."""
    return cluster(read(spark, data_dir, "embeddings"))
