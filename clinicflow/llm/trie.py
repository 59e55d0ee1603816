"""The prefix tree of conversations: which share their first turns, and what sharing them saves.

Equal conversations are counted together first. The distinct ones are sorted and dealt to shards by
range, so conversations with common first turns lie side by side. A shard numbers its turns by a
dictionary and enters its conversations into a ternary search tree, the middle one of a range first,
which keeps the tree balanced. One walk over the nodes sums up members, leaves and savings.

Only prefixes that the neighbouring shard has too are incomplete then. These few nodes are merged
afterwards, and their subtrees summed up over the prefixes of each.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clinicflow.session import shared

WORDS = r"[^\x20\x09-\x0D]+"

#: Bytes of a turn's hash in a path, and about how many turns a shard has.
TURN, SHARD_TURNS = 16, 1_000_000

NO_ENDS = hashlib.sha256().hexdigest()

NODES = ("conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, "
         "saved_tokens long, ends_sha256 string, words long, line array<binary>")


class TernaryTree:
    """A ternary search tree over sequences of numbers; each node is one distinct prefix, node 0 the empty one."""

    def __init__(self):
        self.turn, self.parent = [-1], [-1]
        self.less, self.more, self.next = [0], [0], [0]

    def enter(self, sequence: list[int]) -> int:
        """The node of `sequence`, with all its prefixes entered."""
        turn, less, more, following = self.turn, self.less, self.more, self.next
        parent = 0
        for number in sequence:
            links, at = following, parent
            while (node := links[at]) and turn[node] != number:
                links, at = less if number < turn[node] else more, node
            if not node:
                node = links[at] = len(turn)
                turn.append(number)
                self.parent.append(parent)
                for new in (less, more, following):
                    new.append(0)
            parent = node
        return parent


def middle_first(n: int) -> Iterator[int]:
    """0 to n - 1, each range's middle before its halves."""
    ranges = [(0, n)]
    while ranges:
        start, end = ranges.pop()
        if start < end:
            middle = (start + end) // 2
            yield middle
            ranges += [(middle + 1, end), (start, middle)]


def common_turns(one: bytes | None, other: bytes | None) -> int:
    if one is None or other is None:
        return 0
    return len(os.path.commonprefix([one, other])) // TURN


def shard_nodes(table: pa.Table, before: bytes | None, after: bytes | None) -> pa.Table:
    """All nodes of a shard's conversations, sorted by path; `before` and `after` are the neighbouring paths.

    A node with a `line`, the hashes of its prefixes from the empty one to itself, is to be merged
    with that of other shards. Its counts leave out what such nodes below it have. A node whose
    parent is to be merged has the parent's line and a null parent_conv_id, but no words.
    """
    rows = table.sort_by("path").to_pydict()
    paths = rows["path"]
    turns, codes = np.unique(np.frombuffer(b"".join(paths), f"S{TURN}"), return_inverse=True)
    words_of = np.zeros(len(turns), np.int64)
    words_of[codes] = np.concatenate([np.array(w, np.int64) for w in rows["words"]])
    ends = np.cumsum([len(p) // TURN for p in paths])
    starts = ends - [len(p) // TURN for p in paths]

    tree, last = TernaryTree(), [0] * len(paths)
    for i in middle_first(len(paths)):
        last[i] = tree.enter(codes[starts[i]:ends[i]].tolist())

    size = len(tree.turn)
    members, children, leaves, saved = [0] * size, [0] * size, [0] * size, [0] * size
    least, end_hash, lines = [None] * size, [NO_ENDS] * size, {0: [hashlib.md5().digest()]}
    for node, n, conv, digest in zip(last, rows["members"], rows["conv_id"], rows["ends_sha256"]):
        members[node], least[node], end_hash[node] = n, conv, digest
    for i, depth in ((0, common_turns(before, paths[0])), (-1, common_turns(paths[-1], after))):
        node, up = last[i], []
        while node:
            up.append(node)
            node = tree.parent[node]
        for at, node in enumerate(up[::-1][:depth], 1):
            parent = tree.parent[node]
            lines[node] = lines[parent] + [hashlib.md5(paths[i][:TURN * at]).digest()]

    depths, words = [0] * size, [0] * size
    for node in range(1, size):
        depths[node] = depths[tree.parent[node]] + 1
        words[node] = int(words_of[tree.turn[node]])
    for node in range(size - 1, 0, -1):  # a node is entered after its parent
        parent = tree.parent[node]
        members[parent] += members[node]
        least[parent] = least[node] if least[parent] is None else min(least[parent], least[node])
        if node not in lines:
            leaves[node] = leaves[node] or 1
            saved[node] += (members[node] - 1) * words[node]
            children[parent] += 1
            leaves[parent] += leaves[node]
            saved[parent] += saved[node]
    merged = [node in lines for node in range(size)]
    return pa.table({
        "conv_id": least, "depth": depths,
        "parent_conv_id": [None if merged[n] or merged[tree.parent[n]] else least[tree.parent[n]] for n in range(size)],
        "n_convs": members, "n_children": children, "n_leaves": leaves, "saved_tokens": saved, "ends_sha256": end_hash,
        "words": [words[n] if merged[n] else None for n in range(size)],
        "line": [lines.get(n) or lines.get(tree.parent[n]) for n in range(size)]},
        schema=pa.schema([(c, pa.int64()) for c in ("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves",
                                                    "saved_tokens")]
                         + [("ends_sha256", pa.string()), ("words", pa.int64()), ("line", pa.list_(pa.binary()))]))


def distinct_paths(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Per distinct conversation: path (its turns' hashes end to end), words, members, conv_id, ends_sha256.

    conv_id is the smallest member and ends_sha256 the hash of all, in order. The members of one
    path are read as a stream, so a task holds none of them, however many there are.
    """
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    hashed = turns.select("conv_id", F.struct(
        "position", F.unhex(F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text))).alias("turn"),
        F.regexp_count(text, F.lit(WORDS)).alias("words")).alias("t"))
    paths = (hashed.groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("t"))
             .select("conv_id", F.array_join(F.transform("t.turn", F.hex), "").alias("path"), F.col("t.words").alias("words")))
    paths = shared(conversations.select("conv_id").distinct().join(paths, "conv_id", "left").select(
        "conv_id", F.unhex(F.coalesce("path", F.lit(""))).alias("path"), F.coalesce("words", F.array().cast("array<int>")).alias("words"))
        .withColumn("name", F.md5("path")))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name = None
        for batch in batches:
            names, ids = np.array(batch.column(0).to_pylist(), "S32"), batch.column(1).to_pylist()
            cuts = [0, *(np.flatnonzero(names[1:] != names[:-1]) + 1).tolist(), len(ids)]
            for a, b in zip(cuts, cuts[1:]):
                if a == b:
                    continue
                text = ",".join(map(str, ids[a:b])).encode()
                if names[a] == name:
                    members += b - a
                    digest.update(b"," + text)
                else:
                    if name is not None:
                        yield group(name, least, members, digest)
                    name, least, members, digest = names[a], ids[a], b - a, hashlib.sha256(text)
        if name is not None:
            yield group(name, least, members, digest)

    def group(name, least, members, digest) -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict({"name": [name.decode()], "conv_id": [least], "members": [members],
                                           "ends_sha256": [digest.hexdigest()]})

    groups = (paths.select("name", "conv_id").repartition("name").sortWithinPartitions("name", "conv_id")
              .mapInArrow(count, "name string, conv_id long, members long, ends_sha256 string"))
    return paths.groupBy("name").agg(F.first("path").alias("path"), F.first("words").alias("words")).join(groups, "name").drop("name")


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Per distinct run of first turns: conv_id, depth, parent_conv_id, n_convs, n_children, n_leaves,
    saved_tokens and ends_sha256.

    `turns` has conv_id, position, role and text; a null role or text counts as empty and turns of
    one position follow by their hash. `conversations` (conv_id) may name more conversations, which
    then have no turns; without it, those of `turns` are all. A run is named by its smallest member
    conv_id and its depth in turns. saved_tokens sums, over the run and all that go on from it,
    the words of the last turn for every member but one. ends_sha256 is the SHA-256 of the members
    that end there, in ascending order with commas between them. No conversations, no rows.

    A conversation's turn hashes, 20 bytes a turn, must fit into a task.
    """
    paths = distinct_paths(turns, turns if conversations is None else conversations)
    paths = shared(paths)
    size = paths.agg(F.sum(F.size("words"))).first()[0] or 0
    shards = shared(paths.repartitionByRange(1 + size // SHARD_TURNS, "path").withColumn("shard", F.spark_partition_id()))
    in_order = Window.orderBy("shard")
    sides = shards.groupBy("shard").agg(F.min("path").alias("low"), F.max("path").alias("high")).select(
        "shard", F.lag("high").over(in_order).alias("before"), F.lead("low").over(in_order).alias("after"))

    def build(rows: pa.Table, side: pa.Table) -> pa.Table:
        return shard_nodes(rows, side.column("before")[0].as_py(), side.column("after")[0].as_py())

    nodes = shared(shards.groupBy("shard").cogroup(sides.groupBy("shard")).applyInArrow(build, NODES))
    key = F.element_at("line", -1)
    edge = nodes.where("words is not null").groupBy(key.alias("key")).agg(
        F.first("line").alias("line"), F.first("depth").alias("depth"), F.first("words").alias("words"),
        F.min("conv_id").alias("conv_id"), *(F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")),
        F.max(F.nullif("ends_sha256", F.lit(NO_ENDS))).alias("ends_sha256"))
    edge = shared(edge.withColumn("parent", F.when(F.col("depth") > 0, F.element_at("line", -2))))
    below = edge.where("depth > 0").groupBy(F.col("parent").alias("key")).agg(F.count("*").alias("merged"))
    edge = edge.join(below, "key", "left").withColumn("n_children", F.col("n_children") + F.coalesce("merged", F.lit(0)))
    sums = edge.select(F.explode("line").alias("key"), (F.col("n_leaves") + (F.col("n_children") == 0).cast("long")).alias("leaves"),
                       ((F.col("n_convs") - 1) * F.col("words") + F.col("saved_tokens")).alias("saved")) \
        .groupBy("key").agg(F.sum("leaves").alias("n_leaves"), F.sum("saved").alias("saved_tokens"))
    edge = edge.drop("n_leaves", "saved_tokens").join(sums, "key")
    names = edge.select(F.col("key").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    under = nodes.where("words is null and line is not null").withColumn("parent", key).drop("parent_conv_id")
    return (nodes.where("line is null").select(columns)
            .union(under.join(names, "parent").select(columns))
            .union(edge.join(names, "parent", "left").withColumn("ends_sha256", F.coalesce("ends_sha256", F.lit(NO_ENDS))).select(columns)))
