"""Near-duplicate documents by bottom-k sketches, confirmed on their full shingle sets.

A document's set holds its distinct runs of five words; two documents are linked if their sets
have a Jaccard similarity of 0.75 or more. One hash function orders all shingles and each text
keeps its smallest values. Inverted lists of the kept values generate the overlaps:

* Texts with equal sets are one text from the start, however many copies there are.
* In lists of few texts, every pair of similar size is a candidate if the sketch of its union
  estimates enough similarity.
* Lists of many texts come from passages that many texts share, or from large groups of near
  copies. Of linked texts that share no value of a short list, the shared values are all from
  long lists. So only texts with that many such values matter, and those of a list are put
  together without being paired.

This yields groups that hold every linked pair; the chance that one with similarity 0.75 is
missed is below 1 in 100,000. Within each group the full sets are compared in blocks, and only
a spanning tree of the links leaves a task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinicflow.llm.components import connected_components
from clinicflow.llm.texts import map_texts, read_table
from clinicflow.session import shared

SHINGLE, PERCENT = 5, 75

#: Values in a sketch, and the share of a union sketch that linked texts have in common at least.
KEPT, SURE = 32, 0.375

#: Texts in a list whose pairs are all looked at, long lists that a text is entered in (linked
#: texts share three in four of them), and shingles of one comparing task.
SHORT_LIST, LONG_LISTS, TASK_SHINGLES = 64, 10, 2_000_000

_ODD = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9,
                 0x27D4EB2F165667C5, 0x85EBCA77C2B2AE63], np.uint64)


def shingle_set(text: str | None) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct word runs; a shorter text is one run, an empty one none."""
    words = text.encode("utf-8", "replace").lower().split() if text else []
    if not words:
        return np.empty(0, np.int64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    n = min(SHINGLE, len(words))
    runs = np.full(len(words) - n + 1, n, np.uint64)
    for k in range(n):
        runs = (runs ^ (runs >> np.uint64(29))) * _ODD[k] + hashes[k:len(hashes) - n + 1 + k]
    runs = (runs ^ (runs >> np.uint64(32))) * _ODD[0]
    return np.unique((runs ^ (runs >> np.uint64(29))).view(np.int64))


def sketches(docs: DataFrame) -> DataFrame:
    """doc_id, n_shingles, digest (equal for equal sets) and sketch (the smallest hashes)."""
    def make():
        def compute(texts):
            sets = [shingle_set(t) for t in texts]
            return {"n_shingles": [len(s) for s in sets],
                    "digest": [xxhash.xxh3_128_digest(s.tobytes()) for s in sets],
                    "sketch": [s[:KEPT] for s in sets]}
        return compute

    return map_texts(docs, ["doc_id"], "text", make, "n_shingles long, digest binary, sketch array<long>")


def candidate_links(texts: DataFrame) -> DataFrame:
    """Edges (u, v) between text ids that join every pair of linked texts in one component.

    Two texts with the same 64-bit id would only be compared in vain.
    """
    kept = texts.select("id", "n", F.explode("sketch").alias("value"))
    lengths = kept.groupBy("value").agg(F.count("*").alias("length")).where("length > 1")
    short = (kept.join(lengths.where(F.col("length") <= SHORT_LIST), "value")
             .groupBy("value").agg(F.sort_array(F.collect_list(F.struct("n", "id"))).alias("list")))
    pairs = short.select(F.explode(F.expr(
        f"flatten(transform(list, (x, i) -> transform(filter(slice(list, i + 2, {SHORT_LIST}), "
        f"y -> 100 * x.n >= {PERCENT} * y.n), y -> struct(x.id as u, y.id as v))))")).alias("p")) \
        .select("p.*").distinct()
    # The upper halves of the hashes are enough for the estimate and keep the order.
    halves = F.transform("sketch", lambda x: F.shiftright(x, 32).cast("int"))
    one, two = (texts.select(F.col("id").alias(k), halves.alias(f"{k}_sketch")) for k in "uv")
    union = F.slice(F.array_sort(F.array_union("u_sketch", "v_sketch")), 1, KEPT)
    common = F.size(F.array_intersect(F.array_intersect("u_sketch", "v_sketch"), union))
    close = pairs.join(one, "u").join(two, "v").where(common >= SURE * F.size(union)).select("u", "v")

    long = (kept.join(lengths.where(F.col("length") > SHORT_LIST), "value")
            .groupBy("id", "n").agg(F.sort_array(F.collect_list("value")).alias("values"))
            .where(F.size("values") >= SURE * F.least("n", F.lit(KEPT)))
            .select("id", F.explode(F.slice("values", 1, LONG_LISTS)).alias("value")))
    first = long.groupBy("value").agg(F.min("id").alias("u"))
    return close.union(long.join(first, "value").select("u", F.col("id").alias("v")).distinct())


def stretches(start: np.ndarray, length: np.ndarray) -> np.ndarray:
    """The positions start, start + 1, ... of every stretch, end to end."""
    return np.repeat(start - np.cumsum(length) + length, length) + np.arange(length.sum())


def spanning_links(sets: list[np.ndarray]) -> Iterator[tuple[int, int]]:
    """Links that connect what is linked among `sets` (sorted, distinct): from a first set to others.

    Two linked sets share one of their rarest shingles: of n, a quarter and one more are enough.
    So a set is compared only with those that share such a shingle, and only while they aren't
    connected yet. Memory grows with the shingles, not with pairs of sets.
    """
    sizes = np.array([len(s) for s in sets], np.int64)
    _, codes, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    rarity = np.empty(len(counts), np.int64)
    rarity[np.argsort(counts, kind="stable")] = np.arange(len(counts))
    owner, codes = np.repeat(np.arange(len(sets)), sizes), rarity[codes]
    order = np.lexsort((codes, owner))
    codes, counts, starts = codes[order], np.sort(counts), np.cumsum(sizes) - sizes
    rare = np.arange(len(codes)) - np.repeat(starts, sizes) < np.repeat(sizes - -(-PERCENT * sizes // 100) + 1, sizes)
    rare &= counts[codes] > 1
    first_rare = np.concatenate([[0], np.cumsum(rare)])[np.append(starts, len(codes))]
    rare_codes, holder = codes[rare], owner[rare]
    by_code = np.argsort(rare_codes, kind="stable")
    listed_codes, listed = rare_codes[by_code], holder[by_code]
    list_start = np.searchsorted(listed_codes, np.arange(len(counts) + 1))

    free, left, at_listing = np.ones(len(sets), bool), len(sets), len(sets)
    held = np.zeros(len(counts), bool)
    for first in range(len(sets)):
        if not free[first]:
            continue
        free[first], left, waiting = False, left - 1, [first]
        while waiting:
            one = waiting.pop()
            if 2 * left < at_listing:  # drop connected sets from the lists
                some = free[listed]
                listed_codes, listed, at_listing = listed_codes[some], listed[some], left
                list_start = np.searchsorted(listed_codes, np.arange(len(counts) + 1))
            mine = rare_codes[first_rare[one]:first_rare[one + 1]]
            others = listed[stretches(list_start[mine], list_start[mine + 1] - list_start[mine])]
            others = np.unique(others[free[others]])
            if not len(others):
                continue
            own = codes[starts[one]:starts[one] + sizes[one]]
            held[own] = True
            inside = held[codes[stretches(starts[others], sizes[others])]]
            common = np.add.reduceat(inside, np.cumsum(sizes[others]) - sizes[others], dtype=np.int64)
            held[own] = False
            others = others[100 * common >= PERCENT * (sizes[one] + sizes[others] - common)].tolist()
            free[others] = False
            left -= len(others)
            waiting += others
            for other in others:
                yield first, other


def confirmed_links(docs: DataFrame, members: DataFrame) -> DataFrame:
    """Edges (u, v) of real links among `members` (doc_id, digest, n, component).

    Components of up to TASK_SHINGLES are compared in one task. A larger one is divided by
    set size, as linked sets differ by a quarter at most, and dealt to blocks; each pair of
    blocks is a task.
    """
    size = F.floor(F.log("n") / float(np.log(100 / PERCENT))).cast("int")
    weights = (members.groupBy("component", size.alias("q")).agg(F.sum("n").alias("n"))
               .groupBy("component").agg(F.sum("n").alias("total"), F.max("n").alias("most"))
               .withColumn("blocks", F.when(F.col("total") <= TASK_SHINGLES, 0)
                           .otherwise(F.ceil(4 * F.col("most") / TASK_SHINGLES)).cast("int")))
    dealt = members.join(weights, "component").withColumn("q", size).withColumn(
        "block", F.pmod(F.xxhash64("digest"), F.greatest("blocks", F.lit(1))).cast("int"))

    def make():
        def compute(texts):
            sets = [shingle_set(t) for t in texts]
            return {"found": [xxhash.xxh3_128_digest(s.tobytes()) for s in sets], "shingles": [s.tobytes() for s in sets]}
        return compute

    texts = dealt.join(docs.select("doc_id", "text"), "doc_id")
    sets = map_texts(texts, ["component", "digest", "q", "block", "blocks"], "text", make, "found binary, shingles binary") \
        .where("found = digest")
    tasks = F.expr("""if(blocks = 0, array(struct(0 as q, 0 as i, 0 as j)),
        flatten(transform(array(q, q - 1), low -> transform(sequence(0, blocks - 1),
            other -> struct(low as q, least(block, other) as i, greatest(block, other) as j)))))""")
    sets = sets.withColumn("task", F.explode(tasks)).select("component", "task", "digest", "shingles")

    def compare(table: pa.Table) -> pa.Table:
        names = table.column("digest").to_pylist()
        found = [(names[a], names[b]) for a, b in spanning_links(
            [np.frombuffer(s, np.int64) for s in table.column("shingles").to_pylist()])]
        u, v = zip(*found) if found else ([], [])
        return pa.table({"u": pa.array(u, pa.binary()), "v": pa.array(v, pa.binary())})

    return sets.groupBy("component", "task").applyInArrow(compare, "u binary, v binary")


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Per document: doc_id, n_shingles, component_id, kept.

    component_id is the smallest doc_id reachable by links, kept is true where it is the
    document's own. Documents without words are linked with nothing. Repeated rows each give a
    row; a doc_id with different texts is linked as each of them.
    """
    rows = shared(sketches(docs))
    texts = rows.where("n_shingles > 0").groupBy("digest").agg(
        F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n"), F.first("sketch").alias("sketch"))
    texts = shared(texts.withColumn("id", F.xxhash64("digest")))
    groups = connected_components(candidate_links(texts))
    members = texts.drop("sketch").join(groups.withColumnRenamed("node", "id"), "id")
    linked = connected_components(confirmed_links(docs, members)).withColumnRenamed("node", "digest")
    roots = texts.select("digest", "doc_id").join(linked, "digest", "left") \
        .withColumn("component", F.coalesce("component", "digest"))
    least = roots.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    found = roots.join(least, "component").select("digest", "component_id")
    return (rows.drop("sketch").withColumn("digest", F.when(F.col("n_shingles") > 0, F.col("digest")))
            .join(found, "digest", "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
            .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id"))))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups over all documents of `folder`."""
    return near_duplicates(read_table(spark, folder, "documents"))
