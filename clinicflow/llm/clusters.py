"""Centroid clustering in whole numbers, with bounds that spare most distance computations.

Every vector keeps, for each centroid, the distance it was last measured at and the round of that.
All earlier centroids are kept, so a stored distance is loosened by how far the centroid has moved
since then in total: the norm of one displacement, not the sum of its steps. A vector whose own
centroid is surely the nearest stays. Where that is unsure, distances are measured anew, exactly.

Vectors travel in blocks with their bounds. A round reads the blocks of the one before and writes
new ones; only the sums of each cluster reach the driver.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinicflow.llm.texts import read_table
from clinicflow.session import drop_scratch, scratch_dir

#: A component's whole number counts this many steps a unit; components from LARGEST on are not
#: used, as their squares would pass 64 bits. Vectors in a block.
SCALE, LARGEST, BLOCK = 1024, 100_000, 1024

BLOCKS = "ids array<long>, vectors binary, cluster binary, measured binary, distances binary, sums array<long>"


def assign(vectors: np.ndarray, cluster: np.ndarray, measured: np.ndarray, distances: np.ndarray,
           history: np.ndarray) -> int:
    """Bring `cluster` up to date with the last centroids of `history` (round x cluster x component).

    distances[i, k] was taken in round measured[i, k], -1 for never. Ties go to the smaller
    number. Returns how many distances were measured.
    """
    moved = np.sqrt(((history - history[-1]) ** 2).sum(axis=2, dtype=np.float64))
    moved = np.vstack([moved, np.full((1, moved.shape[1]), np.inf)])  # row -1: never measured
    drift = moved[measured, np.arange(history.shape[1])]
    drift += 1e-9 * (1 + distances + drift)  # for rounding
    every = np.arange(len(vectors))
    above, below = (distances + drift)[every, cluster], distances - drift
    below[every, cluster] = np.inf
    unsure = np.flatnonzero(below.min(axis=1) <= above)

    def measure(i: np.ndarray, k: np.ndarray) -> np.ndarray:
        apart = vectors[i] - history[-1][k]
        squares = np.einsum("ij,ij->i", apart, apart)
        distances[i, k], measured[i, k] = np.sqrt(squares), len(history) - 1
        return squares

    own = cluster[unsure]
    squares = np.full((len(unsure), history.shape[1]), np.iinfo(np.int64).max)
    squares[np.arange(len(unsure)), own] = measure(unsure, own)
    at, k = np.nonzero(below[unsure] <= distances[unsure, own][:, None] * (1 + 1e-9))
    squares[at, k] = measure(unsure[at], k)
    cluster[unsure] = squares.argmin(axis=1)
    return len(unsure) + len(at)


def to_blocks(vectors: DataFrame, centroids: int, dims: int) -> DataFrame:
    """The vectors (vec_id, embedding) in blocks for which nothing has been measured."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(i, BLOCK) for b in batches for i in range(0, b.num_rows, BLOCK)):
            n, numbers = batch.num_rows, batch.column(1).flatten().to_numpy(zero_copy_only=False)
            yield pa.RecordBatch.from_pydict({
                "ids": pa.ListArray.from_arrays([0, n], batch.column(0).cast(pa.int64())),
                "vectors": [np.floor(numbers.astype(np.float64) * SCALE).astype(np.int32).tobytes()],
                "cluster": [np.zeros(n, np.int32).tobytes()],
                "measured": [np.full(n * centroids, -1, np.int32).tobytes()],
                "distances": [np.zeros(n * centroids).tobytes()], "sums": pa.array([[]], pa.list_(pa.int64()))})

    return vectors.select("vec_id", "embedding").mapInArrow(pack, BLOCKS)


def by_block(blocks: DataFrame, compute: Callable[[dict], pa.RecordBatch], schema: str) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                yield compute(batch.slice(i, 1))

    return blocks.mapInArrow(run, schema)


def column(block: pa.RecordBatch, name: str, kind: type, width: int | None = None) -> np.ndarray:
    found = np.frombuffer(block.column(name)[0].as_py(), kind)
    return found if width is None else found.reshape(-1, width)


def next_round(blocks: DataFrame, history: np.ndarray) -> DataFrame:
    """The blocks with all vectors at their nearest centroid; sums has each cluster's size and component sums."""
    _, count, dims = history.shape

    def compute(block: pa.RecordBatch) -> pa.RecordBatch:
        vectors = column(block, "vectors", np.int32, dims).astype(np.int64)
        cluster = column(block, "cluster", np.int32).copy()
        measured, distances = column(block, "measured", np.int32, count).copy(), column(block, "distances", float, count).copy()
        assign(vectors, cluster, measured, distances, history)
        groups = [vectors[cluster == k] for k in range(count)]
        sums = [n for g in groups for n in (len(g), *g.sum(axis=0).tolist())]
        return pa.RecordBatch.from_pydict({
            "ids": block.column("ids"), "vectors": block.column("vectors"), "cluster": [cluster.tobytes()],
            "measured": [measured.tobytes()], "distances": [distances.tobytes()], "sums": [sums]})

    return by_block(blocks, compute, BLOCKS)


def moved_centroids(blocks: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Each cluster's mean, rounded down; an empty cluster keeps its centroid."""
    totals = (blocks.select(F.posexplode("sums").alias("place", "part"))
              .groupBy("place").agg(F.sum(F.col("part").cast("decimal(38,0)")).alias("total")))
    rows = {r.place: int(r.total) for r in totals.collect()}  # one for each cluster and component
    width = centroids.shape[1] + 1
    return np.array([[rows[k * width + 1 + i] // n for i in range(width - 1)] if (n := rows[k * width]) else old
                     for k, old in enumerate(centroids.tolist())], np.int64)


def cluster_vectors(vectors: DataFrame, seed: str = "3", count: int = 8, rounds: int = 10, dims: int = 64) -> DataFrame:
    """Per vector: vec_id, cluster, distance (squared), cluster_inertia, inertia and centroid_sha256.

    Vectors (vec_id, embedding) of another length, with null or non-finite components or with one
    of LARGEST or more take no part. The first centroids are the vectors with the smallest
    SHA-256 of "seed:vec_id"; with fewer vectors than `count` there are fewer clusters. Repeated
    rows count each. cluster_inertia and inertia sum the distances of a cluster and of all.
    """
    spark = vectors.sparkSession
    usable = vectors.where(f"size(embedding) = {dims}").where(
        F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < LARGEST)))
    name = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    first = usable.orderBy(name, "embedding").limit(count).select("embedding").collect()
    out = "vec_id long, cluster int, distance long"
    if not first:
        return spark.createDataFrame([], f"{out}, cluster_inertia long, inertia long, centroid_sha256 string")
    centroids = np.floor(np.array([r.embedding for r in first], np.float64) * SCALE).astype(np.int64)
    blocks, history, last = to_blocks(usable, len(centroids), dims), [centroids], None
    for step in range(rounds + 1):
        path = scratch_dir(spark, f"clusters-{step}")
        next_round(blocks, np.array(history)).write.parquet(path)
        blocks = spark.read.schema(BLOCKS).parquet(path)
        if last:
            drop_scratch(spark, last)
        last = path
        if step < rounds:
            history.append(moved_centroids(blocks, history[-1]))

    def measure(block: pa.RecordBatch) -> pa.RecordBatch:
        cluster = column(block, "cluster", np.int32)
        apart = column(block, "vectors", np.int32, dims) - history[-1][cluster]
        return pa.RecordBatch.from_arrays([block.column("ids").flatten(), pa.array(cluster),
                                           pa.array(np.einsum("ij,ij->i", apart, apart))], ["vec_id", "cluster", "distance"])

    rows = by_block(blocks, measure, out)
    inertia = {r.cluster: r.total for r in rows.groupBy("cluster").agg(F.sum("distance").alias("total")).collect()}
    hashes = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in history[-1].tolist()]
    return rows.select(
        "*", F.array(*(F.lit(inertia.get(k, 0)).cast("long") for k in range(len(hashes))))[F.col("cluster")].alias("cluster_inertia"),
        F.lit(sum(inertia.values())).cast("long").alias("inertia"), F.array(*map(F.lit, hashes))[F.col("cluster")].alias("centroid_sha256"))


def embedding_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Clusters of all embeddings of `folder`."""
    return cluster_vectors(read_table(spark, folder, "embeddings"))
