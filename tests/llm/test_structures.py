"""Clusters, the conversation tree and the streaming encoder, each against a plain version."""

import collections
import hashlib
import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from clinicflow.llm import bpe, clusters, trie

TURNS = "conv_id long, position int, role string, text string"


def lloyd(rows, count=8, rounds=10):
    """All distances in every round."""
    vectors = np.floor(np.array([v for _, v in rows], float) * 1024).astype(np.int64)
    first = sorted(range(len(rows)), key=lambda i: (hashlib.sha256(f"3:{rows[i][0]}".encode()).hexdigest(), rows[i][1]))
    centroids = vectors[first[:count]]
    for step in range(rounds + 1):
        squares = ((vectors[:, None] - centroids) ** 2).sum(axis=2)
        nearest = squares.argmin(axis=1)
        if step < rounds:
            centroids = np.array([vectors[nearest == k].sum(axis=0) // (nearest == k).sum() if (nearest == k).any() else c
                                  for k, c in enumerate(centroids)])
    distance = squares.min(axis=1)
    return sorted((rows[i][0], k, d, int(distance[nearest == k].sum()), int(distance.sum()),
                   hashlib.sha256(",".join(map(str, centroids[k].tolist())).encode()).hexdigest())
                  for i, (k, d) in enumerate(zip(nearest.tolist(), distance.tolist())))


def test_clusters_equal_full_search(spark):
    rng = np.random.default_rng(1)
    middles = rng.normal(size=(5, 6))
    rows = [(i, (middles[i % 5] + rng.normal(size=6) / 4).tolist()) for i in range(700)]
    rows += [(9, rows[9][1])] * 30 + [(800 + i, [i % 3 / 1024] * 6) for i in range(60)]  # repeats and ties
    odd = [(900, None), (901, [1.0] * 5), (902, [float("nan")] * 6), (903, [None] * 6), (904, [float("inf")] * 6), (905, [1e9] * 6)]
    frame = spark.createDataFrame([(*r, "x") for r in rows + odd], "vec_id long, embedding array<double>, cluster string")
    assert sorted(map(tuple, clusters.cluster_vectors(frame, dims=6).collect())) == lloyd(rows)
    few = clusters.cluster_vectors(frame.where("vec_id in (3, 4)"), dims=6).collect()
    assert sorted(map(tuple, few)) == lloyd([r for r in rows if r[0] in (3, 4)])
    assert clusters.cluster_vectors(frame.where("vec_id >= 900"), dims=6).collect() == []


def test_stored_bounds_spare_distances():
    rng = np.random.default_rng(3)
    vectors = rng.integers(-50, 50, (900, 4)) + np.repeat(np.eye(4, 4, dtype=np.int64) * 2000, 225, axis=0)
    history, cluster = [vectors[::225] + 40], np.zeros(900, np.int32)
    measured, distances, counts = np.full((900, 4), -1, np.int32), np.zeros((900, 4)), []
    for _ in range(6):
        counts.append(clusters.assign(vectors, cluster, measured, distances, np.array(history)))
        assert (cluster == ((vectors[:, None] - history[-1]) ** 2).sum(axis=2).argmin(axis=1)).all()
        history.append(history[-1] + rng.integers(-3, 4, (4, 4)))
    assert counts[0] == 3600 and sum(counts[1:]) == 0


def prefixes(rows, conversations):
    """Every prefix with its members in a dictionary."""
    whole, members, children = {c: () for c in conversations}, collections.defaultdict(list), collections.defaultdict(set)
    for conv, _, role, text in sorted(rows, key=lambda r: r[:2]):
        whole[conv] += ((role or "", text or ""),)
    for conv in sorted(whole):
        for depth in range(len(whole[conv]) + 1):
            members[whole[conv][:depth]].append(conv)
            if depth:
                children[whole[conv][:depth - 1]].add(whole[conv][:depth])
    leaves, saved = collections.Counter(), collections.Counter()
    for key in sorted(members, key=len, reverse=True):
        leaves[key] += not children[key]
        if key:
            saved[key] += (len(members[key]) - 1) * len(key[-1][1].split())
            leaves[key[:-1]] += leaves[key]
            saved[key[:-1]] += saved[key]
    ends = {k: ",".join(str(c) for c in m if whole[c] == k) for k, m in members.items()}
    return {(m[0], len(k)): (members[k[:-1]][0] if k else None, len(m), len(children[k]), leaves[k], saved[k],
                             hashlib.sha256(ends[k].encode()).hexdigest()) for k, m in members.items()}


@pytest.mark.parametrize("shard_turns", [1_000_000, 40, 3])
def test_prefix_tree_equals_a_dictionary(spark, monkeypatch, shard_turns):
    monkeypatch.setattr(trie, "SHARD_TURNS", shard_turns)
    rng = random.Random(5)
    # Made-up turns: few texts, so that many conversations share openings.
    rows = [(c, at, rng.choice(["user", None]), rng.choice(["one two", "three", "", None]))
            for c in range(60) for at in range(rng.randint(0, 5))]
    rows += [(100 + c, at, "user", f"long {at}") for c in range(20) for at in range(60 - c % 2)]
    conversations = set(range(60)) | {r[0] for r in rows} | {500, 501}
    got = trie.prefix_tree(spark.createDataFrame(rows, TURNS), spark.createDataFrame([(c,) for c in conversations], "conv_id long"))
    found = [tuple(r) for r in got.collect()]
    assert {r[:2]: r[2:] for r in found} == prefixes(rows, conversations) and len(found) == len(prefixes(rows, conversations))


def test_prefix_tree_of_no_conversations(spark):
    assert trie.prefix_tree(spark.createDataFrame([], TURNS)).collect() == []


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.mark.parametrize(("window", "piece"), [(1 << 10, 1 << 16), (30, 200), (5, 20)])
def test_ids_leave_only_when_they_are_stable(monkeypatch, vocabulary, window, piece):
    monkeypatch.setattr(bpe, "WINDOW", window)
    monkeypatch.setattr(bpe, "PIECE", piece)
    machine, library, rng = bpe.Transducer(vocabulary), Tokenizer.from_file(vocabulary), random.Random(5)
    tokens = [t for t in machine.ids if t.isascii() and t.isalpha()]
    # Made-up texts: words without an end, cut tokens, runs of signs and of white space, a special token.
    texts = ["", " " * 700 + "x", "a" * 3000, "日本語、" * 300, "<|endoftext|> a <|endoftext|>", " the\0unusualness \x1c a　b  ", "it's 'S we'll "]
    texts += ["".join(rng.choice(tokens)[:rng.randint(1, 20)] for _ in range(200)) for _ in range(20)]
    texts += ["".join(rng.choice("=- ") * rng.randint(1, 70) for _ in range(40)) for _ in range(20)]
    for text in texts:
        pieces = list(machine.encode(text))
        assert np.concatenate([*pieces, []]).tolist() == library.encode(text, add_special_tokens=False).ids
        assert "".join(machine.decode(pieces)) == text
    for _ in range(300):  # ids that cut characters apart
        ids = [rng.randrange(50_257) for _ in range(20)]
        assert "".join(machine.decode(np.array([i]) for i in ids)) == library.decode(ids, skip_special_tokens=False)


def test_round_trip_digests(spark, vocabulary):
    texts = ["one  two", None, "", "é日 <|endoftext|>", "one  two"]
    got = sorted(bpe.round_trips(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), vocabulary).collect())
    for row, text in zip(got, texts, strict=True):
        ids = Tokenizer.from_file(vocabulary).encode(text or "", add_special_tokens=False).ids
        digests = [hashlib.sha256(x.encode()).hexdigest() for x in (",".join(map(str, ids)), text or "")]
        assert [row.n_tokens, row.ids_sha256, row.decoded_sha256] == [len(ids), *digests]
