"""Remove long strings that an earlier document already has, byte by byte.

A byte goes if some 50-byte string over it also starts in a document with a smaller doc_id. The
search compares hashes one bucket at a time, and starts from cover positions. Only equal strings
matter, which equal hashes show, so suffixes need no order. Any two equal 50-byte strings hold a cover position at the same offset, here the one whose next bytes have the
smallest hash. Neighbouring strings with the same cover position form a run, named by its whole
content, so strings of a long copy are settled by the names of a few runs. Where runs of
different documents share the cover suffix but not the name, their strings are compared one by one.

Texts are packed into slices. A slice sends each distinct key once, with its smallest doc_id,
and learns whether another slice has an earlier one; so a bucket never holds a row for every copy, and no
task holds more than a slice or a bucket.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinicflow.llm.texts import read_table, slices
from clinicflow.session import scratch_dir

#: Bytes of a string that counts as repeated, and of the suffix that picks cover positions.
LENGTH, COVER = 50, 18

#: Characters in a slice, bytes of text for each bucket, and marks that may be broadcast.
SLICE_CHARS, BUCKET_BYTES, BROADCAST_BYTES = 400_000, 4 << 20, 64 << 20

#: Stands for a missing doc_id, which is earlier than none.
NO_ID = np.iinfo(np.int64).max

#: Bits of a key's mark.
EARLIER, OPEN = 1, 2

_STEP = 0x9E3779B97F4A7C15
_BYTE = np.random.default_rng(5).integers(1, 1 << 63, 256).astype(np.uint64)


class Runs(NamedTuple):
    """Runs of a slice: first and last string start, cover suffix, name and document of each."""

    first: np.ndarray
    last: np.ndarray
    cover: np.ndarray
    name: np.ndarray
    doc: np.ndarray

    def keys(self) -> np.ndarray:
        """Cover suffix and name, of 48 bits each."""
        return np.stack([self.cover, self.name], axis=1) & np.uint64(0xFFFF_FFFF_FFFF_0000)


class Hasher:
    """Hashes of any substrings of one byte array."""

    def __init__(self, data: np.ndarray):
        steps = np.full(len(data), _STEP, np.uint64)
        self.total = np.concatenate([[np.uint64(0)], np.cumsum(_BYTE[data] * np.cumprod(steps))])
        self.undo = np.cumprod(np.full(len(data), pow(_STEP, -1, 1 << 64), np.uint64))

    def __call__(self, start: np.ndarray | slice, stop: np.ndarray | slice) -> np.ndarray:
        found = (self.total[stop] - self.total[start]) * self.undo[start]
        return (found ^ (found >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)


def find_runs(data: np.ndarray, sizes: np.ndarray, ids: np.ndarray) -> tuple[Hasher, Runs]:
    """All 50-byte strings inside the documents that stand end to end in `data`, as runs."""
    hasher, n = Hasher(data), len(data)
    if n < LENGTH:
        return hasher, Runs(*(np.empty(0, t) for t in (np.int64, np.int64, np.uint64, np.uint64, np.int64)))
    suffix = hasher(slice(0, n - COVER + 1), slice(COVER, n + 1))
    low = np.uint64((1 << 20) - 1)
    best = (suffix & ~low) | (np.arange(len(suffix), dtype=np.uint64) & low)
    width, span = LENGTH - COVER + 1, 1
    while span < width:  # the smallest of 2, 4, 8 ... neighbours, then of the whole width
        step = min(span, width - span)
        best = np.minimum(best[:-step], best[step:])
        span += step
    starts = np.arange(len(best))
    at = starts + ((best & low).astype(np.int64) - starts) % (1 << 20)
    owner = np.repeat(np.arange(len(sizes)), sizes)
    inside = owner[:len(best)] == owner[LENGTH - 1:]
    new = np.ones(len(best), bool)
    new[1:] = (at[1:] != at[:-1]) | (owner[1:len(best)] != owner[:len(best) - 1])
    first = np.flatnonzero(new & inside)
    last = np.append(np.flatnonzero(new)[1:], len(best))[np.searchsorted(np.flatnonzero(new), first)] - 1
    # The last run of a document ends where strings would reach into the next one.
    last = np.minimum(last, np.cumsum(sizes)[owner[first]] - LENGTH)
    # Cover suffixes have small hashes; hashing them anew spreads them evenly over the buckets.
    cover = suffix[at[first]] * np.uint64(_STEP)
    cover = (cover ^ (cover >> np.uint64(32))) * np.uint64(_STEP)
    return hasher, Runs(first, last, cover, hasher(first, last + LENGTH), ids[owner[first]])


def pack_slices(docs: DataFrame, path: str) -> DataFrame:
    """Write the texts as rows of many documents: slice, ids, sizes and bytes."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n = 0
        for batch in (b.slice(i, 500) for b in batches for i in range(0, b.num_rows, 500)):
            ids, texts = batch.column(1).to_pylist(), batch.column(2).to_pylist()
            for a, b in slices(batch, texts, SLICE_CHARS):
                data = [(t or "").encode("utf-8", "replace") for t in texts[a:b]]
                yield pa.RecordBatch.from_pydict({
                    "slice": [(batch.column(0)[0].as_py() << 32) + n],
                    "ids": [np.array([NO_ID if i is None else i for i in ids[a:b]], np.int64).tobytes()],
                    "sizes": [np.array(list(map(len, data)), np.int64).tobytes()], "bytes": [b"".join(data)]})
                n += 1

    schema = "slice long, ids binary, sizes binary, bytes binary"
    docs.select(F.spark_partition_id().alias("part"), "doc_id", "text").mapInArrow(pack, schema).write.parquet(path)
    return docs.sparkSession.read.schema(schema).parquet(path)


def unpack(row: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    return (np.frombuffer(row["bytes"], np.uint8), np.frombuffer(row["sizes"], np.int64), np.frombuffer(row["ids"], np.int64))


def distinct_keys(keys: np.ndarray, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(distinct keys, smallest doc of each, place of every key among them); keys may have columns."""
    order = np.lexsort((docs, *keys.T[::-1]))
    ordered = keys[order]
    new = np.ones(len(keys), bool)
    new[1:] = (ordered[1:] != ordered[:-1]).any(axis=1)
    place = np.empty(len(keys), np.int64)
    place[order] = np.cumsum(new) - 1
    return ordered[new], docs[order][new], place


def to_planes(values: np.ndarray) -> bytes:
    """Rows of 8-byte numbers, stored byte place by byte place, as equal high bytes then compress."""
    return np.ascontiguousarray(values).view(np.uint8).reshape(len(values), -1).T.tobytes()


def from_planes(data: bytes, columns: int) -> np.ndarray:
    rows = np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(8 * columns, -1).T)
    return rows.view(np.uint64).reshape(-1, columns)


def deal(number: int, keys: np.ndarray, docs: np.ndarray, buckets: int) -> Iterator[dict]:
    """The sorted distinct `keys` of a slice as one row for each bucket, by their leading part."""
    bucket = (keys[:, 0] >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)
    ends = np.append(np.flatnonzero(np.diff(bucket.astype(np.int64), prepend=-1)), len(keys))
    for a, b in zip(ends, ends[1:]):
        yield {"slice": number, "bucket": int(bucket[a]), "keys": to_planes(keys[a:b]), "docs": to_planes(docs[a:b])}


def earliest(dealt: DataFrame, columns: int) -> DataFrame:
    """For each slice, `marks`: a byte for every key sent, EARLIER if another slice has it in an earlier document.

    With two columns the first is a cover suffix and the second a run's name; the mark then has
    OPEN if the suffix has several names.
    """
    def settle(table: pa.Table) -> pa.Table:
        rows = table.select(["keys", "docs"]).to_pylist()
        keys = np.concatenate([from_planes(r["keys"], columns) for r in rows])
        docs = np.concatenate([from_planes(r["docs"], 1)[:, 0] for r in rows]).view(np.int64)
        different, first, place = distinct_keys(keys, docs)
        marks = np.where(first[place] < docs, EARLIER, 0).astype(np.uint8)
        if columns == 2:
            _, back, count = np.unique(different[:, 0], return_inverse=True, return_counts=True)
            marks |= np.where(count[back] > 1, OPEN, 0).astype(np.uint8)[place]
        marks = np.split(marks, np.cumsum([len(r["docs"]) // 8 for r in rows])[:-1])
        return pa.table({"slice": table.column("slice"), "bucket": table.column("bucket"), "marks": [m.tobytes() for m in marks]})

    return (dealt.groupBy("bucket").applyInArrow(settle, "slice long, bucket long, marks binary")
            .groupBy("slice").agg(F.sort_array(F.collect_list(F.struct("bucket", "marks"))).alias("marks"))
            .select("slice", F.col("marks.marks").alias("marks")))


def with_marks(packed: DataFrame, marks: DataFrame, name: str, path: str) -> DataFrame:
    """`packed` with its marks; they are broadcast if their measured size allows, else shuffled."""
    marks.write.parquet(path)
    marks = packed.sparkSession.read.schema("slice long, marks array<binary>").parquet(path).withColumnRenamed("marks", name)
    size = marks.select(F.sum(F.aggregate(name, F.lit(0).cast("long"), lambda n, m: n + F.length(m)))).first()[0] or 0
    return packed.join(F.broadcast(marks) if size <= BROADCAST_BYTES else marks, "slice", "left")


def marked(keys: np.ndarray, docs: np.ndarray, marks: list[bytes] | None) -> tuple[np.ndarray, np.ndarray]:
    """(in an earlier document of this or another slice, open) for every key of a slice."""
    _, first, place = distinct_keys(keys, docs)
    found = np.frombuffer(b"".join(marks or []), np.uint8)[place]
    return (found & EARLIER > 0) | (first[place] < docs), found & OPEN > 0


def settle_runs(row: dict) -> tuple[Runs, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(runs, which are repeated, string starts to look at one by one, their hashes, their docs)."""
    hasher, runs = find_runs(*unpack(row))
    repeated, open_ = marked(runs.keys(), runs.doc, row["run_marks"])
    some = np.flatnonzero(open_ & ~repeated)
    count = runs.last[some] - runs.first[some] + 1
    starts = np.repeat(runs.first[some] - (np.cumsum(count) - count), count) + np.arange(count.sum())
    return runs, repeated, starts, hasher(starts, starts + LENGTH)[:, None], np.repeat(runs.doc[some], count)


def remove_repeats(docs: DataFrame, keep_text: bool = False) -> DataFrame:
    """Per document: doc_id, n_bytes, n_removed, n_spans (removed stretches) and kept_sha256.

    With `keep_text`, column kept has the bytes that stay. Strings are judged on the input and
    never cross documents. A null text counts as empty. Documents with the same doc_id, such as
    repeated rows, remove nothing from one another, and one without doc_id removes nothing.
    """
    spark, path = docs.sparkSession, scratch_dir(docs.sparkSession, "repeats")
    packed = pack_slices(docs, f"{path}/slices")
    size = packed.select(F.sum(F.length("bytes"))).first()[0] or 0
    buckets = 1 + size // BUCKET_BYTES
    dealt_schema = "slice long, bucket long, keys binary, docs binary"

    def rows_of(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            for i in range(batch.num_rows):
                yield batch.slice(i, 1).to_pylist()[0]
                pa.default_memory_pool().release_unused()

    def send_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in rows_of(batches):
            _, runs = find_runs(*unpack(row))
            keys, first, _ = distinct_keys(runs.keys(), runs.doc)
            yield from (pa.RecordBatch.from_pylist([r]) for r in deal(row["slice"], keys, first, buckets))

    def send_strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in rows_of(batches):
            _, _, _, strings, owners = settle_runs(row)
            keys, first, _ = distinct_keys(strings, owners)
            yield from (pa.RecordBatch.from_pylist([r]) for r in deal(row["slice"], keys, first, buckets))

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in rows_of(batches):
            data, sizes, ids = unpack(row)
            runs, repeated, starts, strings, owners = settle_runs(row)
            again = starts[marked(strings, owners, row["string_marks"])[0]]
            change = np.zeros(len(data) + 1, np.int32)
            np.add.at(change, np.concatenate([runs.first[repeated], again]), 1)
            np.add.at(change, np.concatenate([runs.last[repeated], again]) + LENGTH, -1)
            gone = np.cumsum(change[:-1]) > 0
            ends = np.cumsum(sizes)
            out = []
            for doc, a, b in zip(ids.tolist(), (ends - sizes).tolist(), ends.tolist()):
                cut = gone[a:b]
                kept = data[a:b][~cut].tobytes()
                out.append({"doc_id": None if doc == NO_ID else doc, "n_bytes": b - a, "n_removed": b - a - len(kept),
                            "n_spans": int(np.count_nonzero(cut[1:] & ~cut[:-1]) + cut[:1].sum()),
                            "kept_sha256": hashlib.sha256(kept).hexdigest()} | ({"kept": kept} if keep_text else {}))
            yield pa.RecordBatch.from_pylist(out, schema=pa.schema(
                [("doc_id", pa.int64()), ("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64()),
                 ("kept_sha256", pa.string())] + [("kept", pa.binary())] * keep_text))

    packed = with_marks(packed, earliest(packed.mapInArrow(send_runs, dealt_schema), 2), "run_marks", f"{path}/runs")
    packed = with_marks(packed, earliest(packed.mapInArrow(send_strings, dealt_schema), 1), "string_marks", f"{path}/strings")
    return packed.mapInArrow(finish, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string"
                             + ", kept binary" * keep_text)


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Repeated strings of all documents of `folder`."""
    return remove_repeats(read_table(spark, folder, "documents"))
