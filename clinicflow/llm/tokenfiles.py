"""Token-id files: each document's ids compressed apart with one shared zstandard dictionary.

A token file is a Parquet folder of blocks. A block holds many documents in ascending doc_id
order: an offset index (doc ids, frame offsets, token counts) and the compressed frames end to
end. A single short document is read by slicing its frame out of its block. Every block names
the dictionary by hash; the dictionary itself is a table of one row beside the blocks.
"""

from __future__ import annotations

import hashlib
import itertools
import os
import re
import zlib
from array import array
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clinicflow.llm.texts import SPACE, read_table, sample_texts, slices
from clinicflow.session import scratch_dir

CHUNK = re.compile(rf"[^{SPACE}]+")
CONTROLS = re.compile("[\x1c-\x1f]")

#: Letters whose lower case and normal form are sure, and a word of them before ASCII signs.
LATIN = "".join(c for c in map(chr, range(65, 256)) if c.isalpha() and c not in "ªºµ")
WORD_AND_SIGNS = re.compile(rf"([{LATIN}]+)([!-/:-@\[-`{{-~]*)")

#: About how many different texts the shared dictionary is trained on, the longest of them, and its size.
SAMPLE_DOCS, SAMPLE_CHARS, DICTIONARY_BYTES = 2_000, 20_000, 64 << 10

#: Compressed bytes after which a block ends, and cached chunks after which a worker starts anew.
BLOCK_BYTES, MAX_CACHED = 4 << 20, 400_000

BLOCK = ("part int, block int, dictionary string, docs long, tokens long, "
         "doc_ids array<long>, offsets array<long>, counts array<long>, frames binary")


class Places(dict):
    """Numbers new keys in the order in which they are looked up."""

    def __missing__(self, key: str) -> int:
        self[key] = place = len(self)
        return place


class ChunkEncoder:
    """Ids of whole texts by a word-level BPE tokenizer, which never joins text over white space.

    Each distinct chunk between white space is encoded once, and the ids of a text are gathered
    from those of its chunks. The tokenizer lower-cases, and parts a word from the signs after it,
    so a chunk of both is put together from two pieces that many chunks share.
    """

    def __init__(self, path: str, end_id: int):
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import ByteLevel

        self.library, self.end = Tokenizer.from_file(path), end_id
        in_bytes = ByteLevel(add_prefix_space=False, use_regex=False)
        self.letters = str.maketrans({c: in_bytes.pre_tokenize_str(c)[0][0] for c in LATIN})
        self.forget()

    def forget(self) -> None:
        # Ids are kept as bytes, which Python's garbage collector need not visit.
        self.places, self.pieces = Places({"": 0}), {"": b""}  # the empty chunk stands for the end id
        self.sizes, self.pool = array("q", [1]), bytearray(array("I", [self.end]).tobytes())

    def learn(self, chunks: Iterable[str]) -> None:
        """Append the ids of new `chunks` to the pool, in their order."""
        pieces, merge, found, rest = self.pieces, self.library.model.tokenize, [], {}
        for chunk in chunks:
            if chunk.isascii() and chunk.isalpha():
                word, signs = chunk.lower(), ""
            elif m := WORD_AND_SIGNS.fullmatch(chunk):
                word, signs = m[1].lower(), m[2]
                if signs not in pieces:
                    pieces[signs] = array("I", self.library.encode(signs, add_special_tokens=False).ids).tobytes()
            else:
                rest[len(found)] = chunk
                found.append(b"")
                continue
            ids = pieces.get(word)
            if ids is None:
                tokens = merge(word if word.isascii() else word.translate(self.letters))
                ids = pieces[word] = array("I", [t.id for t in tokens]).tobytes()
            found.append(ids + pieces[signs] if signs else ids)
        places, others = list(rest), list(rest.values())
        for i in range(0, len(others), 50_000):
            got = self.library.encode_batch_fast(others[i:i + 50_000], add_special_tokens=False)
            for place, e in zip(places[i:i + 50_000], got):
                found[place] = array("I", e.ids).tobytes()
        self.sizes.extend([len(ids) // 4 for ids in found])
        self.pool += b"".join(found)

    def encode(self, texts: list[str]) -> Iterator[np.ndarray]:
        """The ids of each text, with the end id."""
        if len(self.places) > MAX_CACHED:
            self.forget()
        chunks: list[str] = []
        ends = np.zeros(len(texts) + 1, np.int64)
        for i, text in enumerate(texts):
            # str.split also parts at four control characters that are no white space here.
            chunks += CHUNK.findall(text) if CONTROLS.search(text) else text.split()
            chunks.append("")
            ends[i + 1] = len(chunks)
        known = len(self.places)
        codes = np.fromiter(map(self.places.__getitem__, chunks), np.int64, len(chunks))
        self.learn(itertools.islice(self.places, known, None))
        sizes = np.array(self.sizes)
        first, each = (np.cumsum(sizes) - sizes)[codes], sizes[codes]
        total = np.concatenate([[0], np.cumsum(each)])
        ids = np.frombuffer(self.pool, np.uint32)[np.repeat(first - total[:-1], each) + np.arange(total[-1])]
        for a, b in itertools.pairwise(total[ends]):
            yield ids[a:b].astype("<u4", copy=False)


def encoder(path: str, end_id: int) -> ChunkEncoder:
    """A new encoder for one task. It isn't kept for the next, as workers also run tasks that need the memory."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # tasks are the parallelism
    return ChunkEncoder(path, end_id)


def train_dictionary(docs: DataFrame, tokenizer: str, end_id: int) -> bytes:
    """A zstandard dictionary from a bounded sample of documents; empty if there are too few."""
    import zstandard

    texts = sample_texts(docs.where(F.length("text").between(1, SAMPLE_CHARS)), "text", SAMPLE_DOCS)
    samples = [x.tobytes() for x in encoder(tokenizer, end_id).encode(sorted(r.text for r in texts.collect()))]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except zstandard.ZstdError:  # too little to learn from
        return b""


def write_token_file(docs: DataFrame, path: str, tokenizer: str, end_id: int) -> None:
    """Encode `docs` (doc_id, text) into new token file `path`, in ascending doc_id order.

    A null text is an empty document, which holds the end id alone; repeated doc_ids stand side
    by side and so do those without one. The documents are dealt to tasks by ranges of
    doc_id before they are encoded, so ids are neither shuffled nor encoded twice.
    """
    import zstandard

    spark = docs.sparkSession
    dictionary = train_dictionary(docs, tokenizer, end_id)
    name = hashlib.sha256(dictionary).hexdigest()
    spark.createDataFrame([(name, bytearray(dictionary))], "dictionary string, bytes binary") \
        .coalesce(1).write.parquet(f"{path}/dictionary")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shared = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
        press = zstandard.ZstdCompressor(level=3, dict_data=shared, write_content_size=True)
        model, part, block = encoder(tokenizer, end_id), None, 0
        ids, counts, frames, size = [], [], [], 0

        def finished() -> pa.RecordBatch:
            offsets = np.concatenate([[0], np.cumsum([len(f) for f in frames])])
            return pa.RecordBatch.from_pydict({
                "part": pa.array([part], pa.int32()), "block": pa.array([block], pa.int32()),
                "dictionary": [name], "docs": [len(ids)], "tokens": [sum(counts)],
                "doc_ids": [ids], "offsets": [offsets], "counts": [counts],
                "frames": pa.array([b"".join(frames)], pa.binary())})

        for batch in batches:
            numbers, texts = batch.column(1).to_pylist(), batch.column(2).to_pylist()
            part = batch.column(0)[0].as_py() if part is None and batch.num_rows else part
            for a, b in slices(batch, texts):
                for doc, x in zip(numbers[a:b], model.encode([t or "" for t in texts[a:b]])):
                    ids.append(doc)
                    counts.append(len(x))
                    frames.append(press.compress(x.tobytes()))
                    size += len(frames[-1])
                    if size >= BLOCK_BYTES:
                        yield finished()
                        ids, counts, frames, size, block = [], [], [], 0, block + 1
        if ids:
            yield finished()

    ordered = (docs.select("doc_id", "text").repartitionByRange("doc_id")
               .sortWithinPartitions("doc_id").select(F.spark_partition_id().alias("part"), "doc_id", "text"))
    ordered.mapInArrow(pack, BLOCK).write.parquet(f"{path}/blocks")


def read_token_file(spark: SparkSession, path: str) -> DataFrame:
    """Per stored document: doc_id, start (ids of all documents before it), n_tokens, ids_crc32.

    Everything is computed from the decompressed frames. Starts need one running total over
    the blocks, of which there is one row for megabytes of compressed ids.
    """
    import zstandard

    blocks = spark.read.schema(BLOCK).parquet(f"{path}/blocks")
    before = Window.orderBy("part", "block").rowsBetween(Window.unboundedPreceding, -1)
    starts = blocks.select("part", "block", "tokens").withColumn(
        "first", F.coalesce(F.sum("tokens").over(before), F.lit(0))).drop("tokens")
    (stored,) = spark.read.parquet(f"{path}/dictionary").collect()
    name, dictionary = stored.dictionary, bytes(stored.bytes)

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shared = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
        press = zstandard.ZstdDecompressor(dict_data=shared)
        for batch in batches:
            for row in batch.to_pylist():
                if row["dictionary"] != name:
                    raise ValueError(f"block {row['part']}/{row['block']} needs another dictionary")
                at, frames = row["offsets"], memoryview(row["frames"])
                ids = [press.decompress(frames[a:b]) for a, b in zip(at, at[1:])]
                counts = np.array([len(x) // 4 for x in ids], np.int64)
                yield pa.RecordBatch.from_pandas(pd.DataFrame({
                    "doc_id": pd.array(row["doc_ids"], "Int64"),
                    "start": row["first"] + np.cumsum(counts) - counts, "n_tokens": counts,
                    "ids_crc32": np.array([zlib.crc32(x) for x in ids], np.int64)}), preserve_index=False)

    return blocks.join(starts, ["part", "block"]).select(
        "part", "block", "dictionary", "first", "doc_ids", "offsets", "frames").mapInArrow(
        unpack, "doc_id long, start long, n_tokens long, ids_crc32 long")


def document_ids(spark: SparkSession, path: str, doc_id: int) -> np.ndarray | None:
    """The ids of one document, read from its block alone."""
    import zstandard

    rows = (spark.read.schema(BLOCK).parquet(f"{path}/blocks")
            .withColumn("at", F.array_position("doc_ids", F.lit(doc_id)).cast("int"))
            .where("at > 0")
            .selectExpr("substring(frames, int(offsets[at - 1]) + 1, int(offsets[at] - offsets[at - 1])) f")
            .take(1))
    if not rows:
        return None
    (stored,) = spark.read.parquet(f"{path}/dictionary").collect()
    shared = zstandard.ZstdCompressionDict(bytes(stored.bytes)) if stored.bytes else None
    return np.frombuffer(zstandard.ZstdDecompressor(dict_data=shared).decompress(bytes(rows[0].f)), "<u4")


def encode_documents(docs: DataFrame, tokenizer: str, end_id: int = 2, path: str | None = None) -> DataFrame:
    """Write `docs` to a new token file (by default under the checkpoint folder) and read it back."""
    path = path or scratch_dir(docs.sparkSession, "token-file")
    write_token_file(docs, path, tokenizer, end_id)
    return read_token_file(docs.sparkSession, path)


def document_token_file(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Encode every document of `folder`, by default with $TOKENIZER_DIR's word BPE."""
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return encode_documents(read_table(spark, folder, "documents"), path)
