"""Language identification: a linear-chain conditional random field labels every word.

Words score by hashed features (character n-grams, of which those at a word's edges are its
affixes, and the word itself as a lexicon entry) and neighbours by learned transitions, so
code-switched text gets a language for each stretch. Forward-backward gives each word's
probabilities; a document's language is the one with the largest mean.
"""

from __future__ import annotations

import itertools
import re
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clinicflow.llm.texts import map_texts, place, read_table

#: Signs like ½ and ²: neither digits nor letters, though Python's word class has them.
NUMBER_SIGNS = "".join(c for c in map(chr, range(128, 1 << 17)) if c.isnumeric() and not (c.isdecimal() or c.isalpha()))
WORD = re.compile(rf"[^\W\d_{NUMBER_SIGNS}]+")

#: Latin-1 with every character but the letters made a space, for bytes.translate.
LATIN_LETTERS = bytes(i if chr(i).isalpha() else 32 for i in range(256))

#: Feature buckets, and the lengths of character n-grams (a word's edges count as characters).
BUCKETS, NGRAMS = 1 << 17, (2, 3, 4)

#: Training bound: about this many labelled documents a language, none longer than this.
SAMPLE_DOCS, SAMPLE_CHARS = 200, 20_000

#: Words that a training sequence takes from one document before the next one's follow.
STRETCH, STRETCHES = 30, 3


@dataclass
class LanguageModel:
    languages: list[str]
    weights: np.ndarray  # feature bucket x language
    transitions: np.ndarray  # language x next language, logarithms


def words_of(text: str | None) -> list[str]:
    """The lower-cased runs of letters; texts in Latin-1 alone take a faster way to the same words."""
    text = text.lower() if text else ""
    try:
        return text.encode("latin-1").translate(LATIN_LETTERS).decode("latin-1").split()
    except UnicodeEncodeError:
        return WORD.findall(text)


def features(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """(word index, feature bucket) of every feature of `words`."""
    lengths = np.fromiter(map(len, words), np.int64, len(words)) + 2
    chars = np.frombuffer("".join(f"\x02{w}\x03" for w in words).encode("utf-32-le", "surrogatepass"), np.uint32)
    owner = np.repeat(np.arange(len(words)), lengths)
    mixed = (chars.astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
    at, found, rolled = [], [], np.zeros(len(chars), np.uint64)
    for n in range(1, max(NGRAMS) + 1):
        size = len(chars) - n + 1
        if size <= 0:
            break
        rolled = rolled[:size] * np.uint64(0xC2B2AE3D27D4EB4F) + mixed[n - 1:]
        if n in NGRAMS:
            inside = owner[:size] == owner[n - 1:]
            at.append(owner[:size][inside])
            found.append(rolled[inside])
    # The whole word, as an order-dependent sum of its characters.
    place = (np.arange(len(chars)) - np.repeat(np.cumsum(lengths) - lengths, lengths)).astype(np.uint64)
    spread = (mixed ^ (place * np.uint64(0x165667B19E3779F9))) * np.uint64(0x27D4EB2F165667C5)
    spread ^= spread >> np.uint64(31)
    total = np.concatenate([[np.uint64(0)], np.cumsum(spread)])
    ends = np.cumsum(lengths)
    at.append(np.arange(len(words)))
    found.append(total[ends] - total[ends - lengths])
    key = np.concatenate(found) * np.uint64(0xD6E8FEB86659FD93)
    return np.concatenate(at), (key >> np.uint64(47)).astype(np.int64) % BUCKETS


def word_scores(words: list[str], weights: np.ndarray) -> np.ndarray:
    """Word x language: the sum of each word's feature weights."""
    at, bucket = features(words)
    return np.stack([np.bincount(at, weights[bucket, k], len(words)) for k in range(weights.shape[1])], axis=1)


def forward_backward(scores: np.ndarray, lengths: np.ndarray, transitions: np.ndarray,
                     pairs: np.ndarray | None = None) -> np.ndarray:
    """Each word's language probabilities in sequences that stand end to end in `scores`.

    All sequences advance together, so a step costs little however many there are. Words are
    laid out by their place in a sequence, longest sequence first, so that a step reads and
    writes one stretch of memory. Expected transition counts are added to `pairs` if given.
    """
    move, ones = np.exp(transitions), np.ones((scores.shape[1], 1))
    rank = np.empty(len(lengths), np.int64)
    rank[np.argsort(-lengths, kind="stable")] = np.arange(len(lengths))
    longest = int(lengths.max(initial=0))
    alive = len(lengths) - np.searchsorted(np.sort(lengths), np.arange(longest + 1), side="right")
    start = np.concatenate([[0], np.cumsum(alive)])
    step = np.arange(len(scores)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    place = start[step] + np.repeat(rank, lengths)
    emit = np.empty(scores.shape)
    emit[place] = np.exp(scores - scores.max(axis=1, keepdims=True))
    out, bounds = emit.copy(), start.tolist()
    for t in range(longest):
        state = out[bounds[t]:bounds[t + 1]]
        if t:
            state *= before[:len(state)] @ move
        state /= state @ ones
        before = state
    back = np.ones((len(lengths), scores.shape[1]))
    for t in range(longest - 2, -1, -1):
        ahead = emit[bounds[t + 1]:bounds[t + 2]]
        n = len(ahead)
        ahead = ahead * back[:n]
        state = out[bounds[t]:bounds[t] + n]
        if pairs is not None:
            joint = state[:, :, None] * move * ahead[:, None, :]
            pairs += (joint / joint.sum(axis=(1, 2), keepdims=True)).sum(axis=0)
        ahead = ahead @ move.T
        ahead /= ahead @ ones
        back[:n] = ahead
        state *= ahead
    out = out[place]
    return out / (out @ ones)


def fit(texts: list[str], langs: list[str], rounds: int = 25, rate: float = 0.5, decay: float = 1e-4) -> LanguageModel:
    """Maximise the likelihood of known word labels, over sequences that switch language.

    Every word of a text has the text's language. Stretches of different texts are put end to
    end, so the transitions are learned from switches as well as from staying.
    """
    names = sorted(set(langs))
    stretches = []
    for text, lang in zip(texts, langs):
        words = words_of(text)
        stretches += [(words[i:i + STRETCH], names.index(lang))
                      for i in range(0, len(words) - STRETCH + 1, STRETCH)] or [(words, names.index(lang))] * bool(words)
    if not stretches:
        return LanguageModel(names, np.zeros((BUCKETS, max(1, len(names))), np.float32), np.zeros((len(names),) * 2))
    stretches = [stretches[i] for i in np.random.default_rng(7).permutation(len(stretches))]
    groups = [stretches[i:i + STRETCHES] for i in range(0, len(stretches), STRETCHES)]
    lengths = np.array([sum(len(w) for w, _ in g) for g in groups])
    codes, distinct = pd.factorize(np.array([w for s, _ in stretches for w in s], dtype=object))
    truth = np.repeat([k for _, k in stretches], [len(w) for w, _ in stretches])
    at, bucket = features(list(distinct))
    width = len(names)
    weights, moves = np.zeros((BUCKETS, width)), np.zeros((width, width))
    inner = np.setdiff1d(np.arange(len(truth) - 1), np.cumsum(lengths) - 1)
    seen = np.bincount(truth[inner] * width + truth[inner + 1], minlength=width * width).reshape(width, width)
    want = np.zeros((len(distinct), width))
    np.add.at(want, (codes, truth), 1)
    past, past_moves = np.full_like(weights, 1e-6), np.full_like(moves, 1e-6)
    for _ in range(rounds):
        each = np.stack([np.bincount(at, weights[bucket, k], len(distinct)) for k in range(width)], axis=1)
        pairs = np.zeros_like(moves)
        got = forward_backward(each[codes], lengths, moves, pairs)
        off = want - np.stack([np.bincount(codes, got[:, k], len(distinct)) for k in range(width)], axis=1)
        slope = np.stack([np.bincount(bucket, off[at, k], BUCKETS) for k in range(width)], axis=1) / len(truth)
        slope -= decay * weights / BUCKETS
        slope_moves = (seen - pairs) / len(truth)
        past += slope ** 2
        past_moves += slope_moves ** 2
        weights += rate * slope / np.sqrt(past)
        moves += rate * slope_moves / np.sqrt(past_moves)
    return LanguageModel(names, weights.astype(np.float32), moves)


def train(labelled: DataFrame, sample_docs: int = SAMPLE_DOCS) -> LanguageModel:
    """Fit on a bounded sample of `labelled` (text, lang): about `sample_docs` a language.

    Rows without text or language, and texts over SAMPLE_CHARS, are not learned from. The
    sample follows a hash of the text, so reruns agree, and copies of a text count once.
    """
    usable = labelled.where(F.col("lang").isNotNull() & F.length("text").between(1, SAMPLE_CHARS)).select("text", "lang")
    counts = usable.groupBy("lang").agg(F.countDistinct(F.xxhash64("text")).alias("count")).collect()  # one row a language
    if not counts:
        return fit([], [])
    share = F.create_map(*itertools.chain.from_iterable(
        (F.lit(r["lang"]), F.lit(sample_docs / r["count"])) for r in counts))
    rows = usable.where(place("text") < share[F.col("lang")]).distinct().collect()
    rows.sort(key=lambda r: (r.lang, r.text))
    return fit([r.text for r in rows], [r.lang for r in rows])


def identify_languages(docs: DataFrame, model: LanguageModel, spans: bool = False,
                       keep: Sequence[str] = ("doc_id",)) -> DataFrame:
    """Per document: the columns `keep`, lang_pred, score (mean probability of that language over the words).

    `und` with score 0 is returned if a text is null or has no letter, or nothing was learned.
    With `spans`, column spans lists the text's stretches as (language, words). Only the text
    is read for a prediction; repeated rows each give a row.
    """
    model = docs.sparkSession.sparkContext.broadcast(model)

    def make():
        known = model.value
        names = np.array(known.languages, dtype=object)

        def compute(texts):
            words = [words_of(t) for t in texts]
            lengths = np.array([len(w) for w in words], np.int64)
            best, score = np.full(len(texts), "und", object), np.zeros(len(texts))
            runs = [[] for _ in texts]
            if len(names) and lengths.any():
                codes, distinct = pd.factorize(np.array(list(itertools.chain.from_iterable(words)), dtype=object))
                each = forward_backward(word_scores(list(distinct), known.weights)[codes], lengths, known.transitions)
                some = np.flatnonzero(lengths)
                mean = np.add.reduceat(each, (np.cumsum(lengths) - lengths)[some]) / lengths[some, None]
                best[some], score[some] = names[mean.argmax(axis=1)], np.clip(mean.max(axis=1), 0, 1)
                if spans:
                    top, ends = each.argmax(axis=1), np.cumsum(lengths)
                    for i in some:
                        runs[i] = [(names[k], len(list(g))) for k, g in itertools.groupby(top[ends[i] - lengths[i]:ends[i]])]
            return {"lang_pred": best, "score": score} | (
                {"spans": [[{"lang": k, "words": n} for k, n in r] for r in runs]} if spans else {})

        return compute

    return map_texts(docs, keep, "text", make, "lang_pred string, score double"
                     + ", spans array<struct<lang string, words int>>" * spans)


def held_out(doc_id: str = "doc_id") -> Column:
    """True for the third of documents that models are never trained on."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 3 == 1, F.lit(False))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document of `folder`, learned from the documents that aren't held out."""
    docs = read_table(spark, folder, "documents")
    model = train(docs.where(~held_out()))
    return identify_languages(docs, model).select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
