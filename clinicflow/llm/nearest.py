"""Approximate nearest neighbours: one navigable small-world graph per shard, merged results.

Vectors are dealt to shards of bounded size by a hash. A task builds a shard's graph and stores
it as flat neighbour arrays, one for each layer, in one row. Each block of queries then searches
every shard, and the best of all shards are kept. Many nodes are inserted and many queries are
searched at once, so the work is in array operations.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clinicflow.llm.texts import read_table
from clinicflow.session import shared

#: Vectors in a shard, queries in a block, nodes inserted at once.
SHARD, QUERIES, BATCH = 4_000, 1_000, 250

#: Links of a node (twice as many in the lowest layer), and candidates kept in a search.
LINKS, BREADTH = 16, 96


def search_layer(vectors: np.ndarray, links: np.ndarray, queries: np.ndarray, entries: np.ndarray, breadth: int):
    """(nodes, similarities) of the `breadth` best nodes found from `entries`, best first.

    All queries take a step together: each opens its best three unopened candidates.
    """
    rows = np.arange(len(queries))[:, None]
    seen = np.zeros((len(queries), len(links) + 1), bool)  # the last column takes missing links
    seen[rows, entries] = True
    found, scores = entries, np.einsum("qd,qed->qe", queries, vectors[entries])
    opened = np.zeros(found.shape, bool)
    while True:
        waiting = np.where(opened | (found < 0), -np.inf, scores)
        best = np.argsort(-waiting, axis=1)[:, :3]
        useful = np.take_along_axis(waiting, best, 1) > -np.inf
        if not useful.any():
            break
        np.put_along_axis(opened, best, True, 1)
        near = np.where(useful[:, :, None], links[np.take_along_axis(found, best, 1)], -1).reshape(len(queries), -1)
        near = np.where(seen[rows, near], -1, near)
        order = np.sort(near, axis=1)
        order[:, 1:][order[:, 1:] == order[:, :-1]] = -1
        near = order
        seen[rows, near] = True
        seen[:, -1] = False
        fresh = np.where(near < 0, -np.inf, np.einsum("qd,qed->qe", queries, vectors[near]))
        found, scores = np.hstack([found, near]), np.hstack([scores, fresh])
        opened = np.hstack([opened, near < 0])
        keep = np.argsort(-scores, axis=1, kind="stable")[:, :breadth]
        found, scores, opened = (np.take_along_axis(x, keep, 1) for x in (found, scores, opened))
    return np.where(np.isfinite(scores), found, -1), scores


def spread_links(vectors: np.ndarray, nodes: np.ndarray, near: np.ndarray, most: int) -> np.ndarray:
    """Up to `most` links for each of `nodes` out of `near`: those closer to it than to a link before.

    Free places then go to the closest of the rest.
    """
    score = np.where(near < 0, -np.inf, np.einsum("qd,qed->qe", vectors[nodes], vectors[near]))
    order = np.argsort(-score, axis=1, kind="stable")[:, :3 * most]
    near, score = np.take_along_axis(near, order, 1), np.take_along_axis(score, order, 1)
    between = np.einsum("qad,qbd->qab", vectors[near], vectors[near])
    chosen = np.zeros(near.shape, bool)
    for k in range(near.shape[1]):
        rival = np.where(chosen, between[:, k], -np.inf).max(axis=1)
        chosen[:, k] = (score[:, k] > rival) & (near[:, k] >= 0)
    rank = np.argsort(np.where(near < 0, 2, ~chosen), axis=1, kind="stable")[:, :most]
    out = np.full((len(nodes), most), -1, np.int32)
    out[:, :rank.shape[1]] = np.take_along_axis(near, rank, 1)
    return out


def build_graph(vectors: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """Layers from the top as (nodes, links by node); a layer holds a sixteenth of the one below."""
    layers: list[tuple[np.ndarray, np.ndarray]] = []
    sizes = [len(vectors)]
    while sizes[-1] > 4 * LINKS:
        sizes.append(sizes[-1] // LINKS)
    order = np.random.default_rng(11).permutation(len(vectors)).astype(np.int32)
    for size in reversed(sizes):
        most = LINKS * (2 if size == len(vectors) else 1)
        links = np.full((len(vectors), most), -1, np.int32)
        done = min(size, max(4 * LINKS, len(layers[-1][0]) if layers else 0))
        for a in range(0, size, BATCH) if done == size else [0, *range(done, size, BATCH)]:
            b = min(size, a + BATCH) if a or done == size else done
            new = order[a:b]
            mates = np.broadcast_to(new, (len(new), len(new))).copy()
            np.fill_diagonal(mates, -1)
            if a:
                entries = descend(vectors, layers, vectors[new])
                near, _ = search_layer(vectors, links, vectors[new], entries, 3 * LINKS)
                mates = np.hstack([near, mates])
            links[new] = spread_links(vectors, new, mates, most)
            # Link back; a full node chooses anew among its links and the new ones.
            source, target = np.repeat(new, most), links[new].ravel()
            source, target = source[target >= 0], target[target >= 0]
            by = np.argsort(target, kind="stable")
            source, target = source[by], target[by]
            ends, first, count = np.unique(target, return_index=True, return_counts=True)
            back = np.full((len(ends), count.max(initial=0)), -1, np.int32)
            back[np.repeat(np.arange(len(ends)), count), np.arange(len(target)) - np.repeat(first, count)] = source
            back = np.where((back[:, :, None] == links[ends][:, None, :]).any(axis=2), -1, back)
            links[ends] = spread_links(vectors, ends, np.hstack([links[ends], back]), most)
        layers.append((order[:size], links))
    return layers


def descend(vectors: np.ndarray, layers: list, queries: np.ndarray) -> np.ndarray:
    """Entry nodes for the layer below `layers`."""
    entries = np.full((len(queries), 1), layers[0][0][0] if layers else 0, np.int32)
    for nodes, links in layers:
        entries = search_layer(vectors, links, queries, entries, 4)[0]
        entries = np.where(entries < 0, entries[:, :1], entries)[:, :1]
    return entries


def unit(vectors: np.ndarray) -> np.ndarray:
    exact = vectors.astype(np.float64)
    return (exact / np.linalg.norm(exact / np.abs(exact).max(axis=1, keepdims=True), axis=1, keepdims=True)
            / np.abs(exact).max(axis=1, keepdims=True)).astype(np.float32)


def usable(embeddings: DataFrame) -> DataFrame:
    """vec_id, embedding (doubles) and dim of vectors that have a direction."""
    double = F.col("embedding").cast("array<double>")
    bad = F.exists(double, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return (embeddings.where("vec_id is not null and embedding is not null").select("vec_id", double.alias("embedding"))
            .where(~F.coalesce(bad, F.lit(True)) & F.exists("embedding", lambda x: x != 0))
            .withColumn("dim", F.size("embedding")))


def search_block(queries: list[dict], vectors: np.ndarray, directions: np.ndarray, ids: np.ndarray, layers: list,
                 k: int) -> pa.RecordBatch:
    """The k rows of one shard found nearest to each of `queries`: query_id, vec_id, score."""
    asked_ids = np.array([q["vec_id"] for q in queries])
    wanted = np.array([q["embedding"] for q in queries])
    targets = unit(wanted)
    found, _ = search_layer(directions, layers[-1][1], targets, descend(directions, layers[:-1], targets), BREADTH)
    near = vectors[found]
    score = np.einsum("qd,qed->qe", wanted, near) / (np.linalg.norm(wanted, axis=1)[:, None] * np.linalg.norm(near, axis=2))
    score = np.repeat(np.where(found < 0, -np.inf, score), k + 1, axis=1)
    one = ids[found].reshape(len(wanted), -1)
    score = np.where((one < 0) | (one == asked_ids[:, None]), -np.inf, score)
    order = np.lexsort((one, -score), axis=1)[:, :k]
    one, score = np.take_along_axis(one, order, 1), np.take_along_axis(score, order, 1)
    real = np.isfinite(score)
    return pa.RecordBatch.from_pydict(
        {"query_id": np.repeat(asked_ids, real.sum(axis=1)), "vec_id": one[real], "score": score[real]})


def nearest(embeddings: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """The k rows of `embeddings` found nearest to each query: query_id, rank, vec_id, score (cosine).

    A query never finds itself. Null, zero and non-finite vectors take no part, and vectors are
    compared with those of their own length only. Of equal vectors only the k + 1 smallest ids
    can be in a result, so a graph holds each vector once, with those ids. Repeated rows count once.
    """
    alike = Window.partitionBy("dim", "embedding").orderBy("vec_id")
    distinct = shared(usable(embeddings).withColumn("place", F.dense_rank().over(alike)).where(F.col("place") <= k + 1)
                      .groupBy("dim", "embedding").agg(F.sort_array(F.collect_set("vec_id")).alias("ids")))
    shards = max(1, -(-distinct.count() // SHARD))

    def build(table: pa.Table) -> pa.Table:
        vectors = np.stack(table.column("embedding").to_numpy())
        ids = np.array([(x + [-1] * k)[:k + 1] for x in table.column("ids").to_pylist()], np.int64)
        layers = build_graph(unit(vectors))
        return pa.table({"dim": table.column("dim")[:1], "shard": table.column("shard")[:1], "ids": [ids.tobytes()],
                         "vectors": [vectors.tobytes()], "nodes": [[n.tobytes() for n, _ in layers]],
                         "links": [[x.tobytes() for _, x in layers]]})

    graphs = shared(distinct.withColumn("shard", F.pmod(F.xxhash64("embedding"), F.lit(shards)).cast("int"))
                    .groupBy("dim", "shard").applyInArrow(
                        build, "dim int, shard int, ids binary, vectors binary, nodes array<binary>, links array<binary>"))
    asked = usable(queries)
    blocks = max(1, -(-queries.count() // QUERIES))
    asked = (asked.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int"))
             .groupBy("dim", "block").agg(F.collect_set(F.struct("vec_id", "embedding")).alias("queries"))
             .withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1)))))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place = None
        for row in (batch.slice(i, 1).to_pylist()[0] for batch in batches for i in range(batch.num_rows)):
            if row["block"] is None:
                place = row["dim"], row["shard"]
                vectors = np.frombuffer(row["vectors"]).reshape(-1, row["dim"])
                ids = np.frombuffer(row["ids"], np.int64).reshape(-1, k + 1)
                layers = [(np.frombuffer(n, np.int32), np.frombuffer(x, np.int32).reshape(len(vectors), -1))
                          for n, x in zip(row["nodes"], row["links"])]
                directions = unit(vectors)
            elif place == (row["dim"], row["shard"]):  # else no vector of this length is in the shard
                yield search_block(row["queries"], vectors, directions, ids, layers, k)

    # A shard's graph comes first in its partition and the blocks of queries follow it. A join could
    # be planned as a broadcast, as Spark doesn't foresee how often `explode` repeats the queries.
    found = (graphs.unionByName(asked, allowMissingColumns=True).repartition(shards, "dim", "shard")
             .sortWithinPartitions("dim", "shard", F.asc_nulls_first("block"))
             .mapInArrow(search, "query_id long, vec_id long, score double"))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Five nearest rows of every embedding of `folder` whose vec_id is divisible by 50."""
    rows = read_table(spark, folder, "embeddings")
    return nearest(rows, rows.where("vec_id % 50 = 0"))
