"""Benchmark decontamination: find training documents that hold test items.

The test items form a BM25 inverted index whose postings lie in blocks with their largest
impact. Every passage of every document is a query. Block maxima first bound what a passage can
score in each block; the passages that remain are searched by block-max WAND, which returns all
items above the threshold. A hit counts once the passage also holds the item by shared runs of
five words: most of the whole item, or most of its question and of its answer. The whole counts
by itself as an answer of a few words has a single run, which any edit breaks.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinicflow.llm.texts import read_table, slices

#: ASCII signs that part words, as a table for bytes.translate.
PARTS = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))

SHINGLE, OVERLAP = 5, 0.75

#: Share of the score a copy needs that an item's commonest words may have and be left out of the first bound.
COMMON = 0.4

#: BM25 parameters, items in a block, and items in one index; larger sets use several indexes.
K1, B, BLOCK, INDEX_ITEMS = 1.2, 0.75, 16, 10_000


def words_of(text: str | None) -> list[bytes]:
    return text.lower().encode("utf-8", "replace").translate(PARTS).split() if text else []


def shingles(words: list[bytes]) -> set[tuple[bytes, ...]]:
    n = min(SHINGLE, len(words))
    return {tuple(words[i:i + n]) for i in range(len(words) - n + 1)} if n else set()


def question_and_answer(text: str) -> tuple[list[bytes], list[bytes]]:
    """The item up to its last sentence, and that sentence; an item of one sentence is both."""
    head, _, tail = text.strip().rstrip(".?!").replace("?", ".").replace("!", ".").rpartition(".")
    question, answer = words_of(head), words_of(tail)
    return (question, answer) if question and answer else (words_of(text),) * 2


def most_lost(values: list[float], size: int, runs: int) -> float:
    """Largest sum of `values` that can be taken out while at most `runs` of the runs of `size` values are broken."""
    best = np.full((size + 1, runs + 1), -np.inf)  # by values since the last one taken out, and runs broken
    best[size, 0] = 0.0
    for i, value in enumerate(values):
        after = np.vstack([best.max(axis=0) + value, best[:-1]])
        after[size] = np.maximum(after[size], best[size])
        if i >= size - 1:  # the run that ends here is broken unless the last one was `size` values ago
            after[:size, 1:] = after[:size, :-1]
            after[:size, 0] = -np.inf
        best = after
    return float(best.max())


def needed_share(question: list[bytes], answer: list[bytes], whole: list[bytes], share: dict[bytes, float]) -> float:
    """Least share of the item's score that a passage has if it holds enough of the item's shingles."""
    size, times = min(SHINGLE, len(whole)), Counter(whole)
    count = len(whole) - size + 1
    values = [share[w] / times[w] for w in whole]
    lost = most_lost(values, size, count - math.ceil(OVERLAP * len(shingles(whole))))
    if len(question) < len(whole):
        # A part shorter than a shingle must be there as it is, so none of its words is lost.
        long = [len(p) >= SHINGLE for p in (question, answer)]
        kept = sum(math.ceil(OVERLAP * len(shingles(p))) for p, x in zip((question, answer), long) if x)
        free = [x for p, x in zip((question, answer), long) for _ in p]
        lost = max(lost, most_lost([v * x for v, x in zip(values, free)], size, count - kept))
    return max(0.001, 0.999 - lost)  # a little less, for rounding


@dataclass
class Entries:
    """Values by term and block, for many terms at once; only those that exist are stored."""

    first: np.ndarray  # place of each term's first value, and the end
    block: np.ndarray
    value: np.ndarray

    @classmethod
    def of(cls, terms: list[dict[int, float]]) -> Entries:
        first = np.cumsum([0] + [len(t) for t in terms])
        return cls(first, np.fromiter((b for t in terms for b in t), np.int64, first[-1]),
                   np.fromiter((x for t in terms for x in t.values()), np.float32, first[-1]))

    def sums(self, place: np.ndarray, term: np.ndarray, places: int, blocks: int) -> np.ndarray:
        """places x blocks: the values of every `term` summed at its `place`."""
        count = self.first[term + 1] - self.first[term]
        at = np.arange(count.sum()) + np.repeat(self.first[term] - np.cumsum(count) + count, count)
        cells = np.repeat(place, count) * blocks + self.block[at]
        return np.bincount(cells, self.value[at], places * blocks).reshape(places, blocks)


@dataclass
class ItemIndex:
    """Inverted index of test items; impacts are shares of the score that a copy of the item needs."""

    ids: list
    parts: list[tuple[set, set, set]]  # shingles of question, answer and whole item
    needed: list[float]  # share of the item's own score that a copy needs
    terms: dict[bytes, int]
    postings: list[list[tuple[int, float]]]
    longest: int
    bounds: list[dict[int, float]] = field(repr=False)  # by term: largest impact in each block that has it
    rare: Entries = field(repr=False)  # the same without each item's commonest words

    @classmethod
    def build(cls, items: list[tuple]) -> ItemIndex:
        items = [(i, t) for i, t in items if words_of(t)]
        bags = [Counter(words_of(t)) for _, t in items]
        df = Counter(w for bag in bags for w in bag)
        mean = sum(sum(bag.values()) for bag in bags) / max(1, len(bags))
        terms = {w: k for k, w in enumerate(df)}
        postings: list[list[tuple[int, float]]] = [[] for _ in terms]
        bounds: list[dict[int, float]] = [{} for _ in terms]
        rare: list[dict[int, float]] = [{} for _ in terms]
        parts = [(*question_and_answer(t), words_of(t)) for _, t in items]
        needed = []
        for n, bag in enumerate(bags):
            norm = K1 * (1 - B + B * sum(bag.values()) / mean)
            impact = {w: math.log(1 + (len(bags) - df[w] + 0.5) / (df[w] + 0.5)) * tf * (K1 + 1) / (tf + norm)
                      for w, tf in bag.items()}
            own = sum(impact.values())
            needed.append(needed_share(*parts[n], {w: x / own for w, x in impact.items()}))
            own, common = own * needed[n], 0.0
            for w, x in sorted(impact.items(), key=lambda y: (-df[y[0]], y[0])):
                term, block, common = terms[w], n // BLOCK, common + x / own
                postings[term].append((n, x / own))
                for table in (bounds, rare) if common > COMMON else (bounds,):
                    table[term][block] = max(table[term].get(block, 0.0), x / own)
        return cls([i for i, _ in items], [tuple(map(shingles, p)) for p in parts], needed,
                   terms, postings, max([sum(bag.values()) for bag in bags], default=1), bounds, Entries.of(rare))

    def search(self, terms: list[int], threshold: float) -> list[tuple[int, float]]:
        """All items that the distinct `terms` score `threshold` or more, by block-max WAND."""
        lists = [self.postings[t] for t in terms]
        most = [max(self.bounds[t].values()) for t in terms]
        at, found, end = [0] * len(lists), [], len(self.ids)
        here = lambda k: lists[k][at[k]][0] if at[k] < len(lists[k]) else end
        order = list(range(len(lists)))
        while True:
            order.sort(key=here)
            total, pivot = 0.0, end
            for k in order:
                total += most[k]
                if total >= threshold:
                    pivot = here(k)
                    break
            if pivot == end:
                return found
            ready = [k for k in order if here(k) <= pivot]
            block = pivot // BLOCK
            if sum(self.bounds[terms[k]].get(block, 0.0) for k in ready) < threshold:
                # No item before the next list's or the next block's can reach the threshold.
                goal = min([(block + 1) * BLOCK, end] + [here(k) for k in order if here(k) > pivot])
            elif here(order[0]) == pivot:
                score = sum(lists[k][at[k]][1] for k in ready)
                if score >= threshold:
                    found.append((pivot, score))
                goal = pivot + 1
            else:
                goal = pivot
            for k in ready:
                while here(k) < goal:
                    at[k] += 1

    def matches(self, texts: list[str | None]) -> Iterator[tuple[int, int, float, float, float]]:
        """(text, item, score, question overlap, answer overlap) of every item held by a text."""
        words = [words_of(t) for t in texts]
        # A passage of two steps holds any item whole, also with as many words put in as a copy may have.
        step = max(32, self.longest + self.longest // (SHINGLE - 1) ** 2)
        first = np.concatenate([[0], np.cumsum([len(w) for w in words])]).astype(np.int64)
        codes = np.fromiter((self.terms.get(w, -1) for x in words for w in x), np.int64, first[-1])
        steps = -(-np.diff(first) // step)
        owner = np.repeat(np.arange(len(texts)), steps)
        starts = first[owner] + (np.arange(len(owner)) - np.repeat(np.cumsum(steps) - steps, steps)) * step
        if not len(owner) or not self.ids:
            return
        # Bound every passage by its distinct rarer words.
        telling = np.append(np.diff(self.rare.first) > 0, False)
        hits = np.flatnonzero(telling[codes])
        place, term = np.divmod(np.unique((np.searchsorted(starts, hits, side="right") - 1)
                                          * len(self.terms) + codes[hits]), len(self.terms))
        half = self.rare.sums(place, term, len(starts), -(-len(self.ids) // BLOCK))
        follows = np.append(owner[1:] == owner[:-1], False)
        passage = half + np.where(follows[:, None], np.roll(half, -1, axis=0), 0)
        best: dict[tuple[int, int], tuple[float, float, float]] = {}
        for k in np.flatnonzero(passage.max(axis=1) >= 1 - COMMON):
            i = int(owner[k])
            a, b = int(starts[k]), min(int(starts[k]) + 2 * step, int(first[i + 1]))
            hits = self.search(np.setdiff1d(codes[a:b], [-1]).tolist(), 1.0)
            held = shingles_by_size(words[i][a - first[i]:b - first[i]]) if hits else None
            for n, score in hits:
                *overlap, whole = (len(p & held[len(next(iter(p)))]) / len(p) for p in self.parts[n])
                if max(whole, min(overlap)) >= OVERLAP:
                    best[i, n] = max(best.get((i, n), (0.0, 0.0, 0.0)), (score * self.needed[n], *overlap))
        for (i, n), x in best.items():
            yield i, n, *x


def shingles_by_size(words: list[bytes]) -> dict[int, set]:
    """Runs of the passage by length; parts shorter than a shingle are compared whole."""
    out: dict[int, set] = defaultdict(set)
    for n in range(1, SHINGLE + 1):
        out[n] = {tuple(words[i:i + n]) for i in range(len(words) - n + 1)}
    return out


def contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Pairs of a document and a test item that it holds: doc_id, item_id, score, question_overlap, answer_overlap.

    An item is held if OVERLAP of its shingles are, or OVERLAP of its question's and of its answer's.
    Documents without a pair hold no item. Null or wordless texts and items match nothing;
    repeated documents and items each give their pairs. Each index has at most INDEX_ITEMS items,
    so its broadcast is bounded; more items make more indexes, each searched by all documents.
    """
    spark = docs.sparkSession
    rows = items.select("item_id", "text")
    shards = max(1, -(-rows.count() // INDEX_ITEMS))
    item_type = rows.schema["item_id"].dataType.simpleString()
    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, item_id {item_type}, " \
             "score double, question_overlap double, answer_overlap double"
    out = None
    for shard in range(shards):
        part = rows.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(shards)) == shard).collect()
        index = spark.sparkContext.broadcast(ItemIndex.build(sorted((tuple(r) for r in part), key=str)))

        def search(batches: Iterator[pa.RecordBatch], index=index) -> Iterator[pa.RecordBatch]:
            known = index.value
            for batch in batches:
                texts = batch.column(1).to_pylist()
                for a, b in slices(batch, texts):
                    found = [*known.matches(texts[a:b])]
                    i, n, *values = zip(*found) if found else [[]] * 5
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(0).take(pa.array([a + x for x in i], pa.int64())),
                         pa.array([known.ids[x] for x in n], pa.int64()), *(pa.array(v, pa.float64()) for v in values)],
                        names=["doc_id", "item_id", "score", "question_overlap", "answer_overlap"])

        found = docs.select("doc_id", "text").mapInArrow(search, schema)
        out = found if out is None else out.unionByName(found)
    return out


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents of `folder` that hold items of its benchmark table."""
    return contaminated(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
