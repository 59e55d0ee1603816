"""Nearest vectors, source mixing and the whole pipeline."""

import numpy as np

import corpus_pipeline
from clinicflow.llm import mixing, nearest


def test_nearest_recall_ties_and_unusable_vectors(spark):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(1500, 16)).astype(np.float32)
    vectors[700:720] = vectors[5]  # one vector many times
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    rows += [(2000, None), (2001, [0.0] * 16), (2002, [float("nan")] + [1.0] * 15), (2003, [1.0, None] + [1.0] * 14)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    got = nearest.nearest(frame, frame.where("vec_id % 50 = 0 or vec_id = 5 or vec_id > 1999")).collect()
    assert [r.vec_id for r in sorted(got) if r.query_id == 5] == [700, 701, 702, 703, 704]
    exact = vectors.astype(float)
    exact /= np.linalg.norm(exact, axis=1, keepdims=True)
    hits = total = 0
    for q in range(0, 1500, 50):
        if 700 <= q < 720:
            continue
        score = exact @ exact[q]
        score[q] = -2
        found = {r.vec_id: r.score for r in got if r.query_id == q}
        assert all(abs(score[i] - s) < 1e-12 for i, s in found.items())
        hits += len(set(np.argsort(-score)[:5]) & set(found))
        total += 5
    assert hits >= 0.9 * total


def test_mixing_meets_targets(spark):
    rows = [(s * 1000 + i, " ".join(["w"] * (1 + (i * 7) % 40)), f"s{s}" if s else None) for s in range(5) for i in range(50 * (s + 1))]
    rows += [(9000, None, "s1"), (9001, "", "s1"), (9002, "a b", "tiny")]
    frame = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = mixing.mix_sources(frame).collect()
    assert len(got) == len(rows) and sorted(got) == sorted(mixing.mix_sources(frame).collect())
    size, source = {d: len((t or "").split()) for d, t, _ in rows}, {d: s for d, _, s in rows}
    assert all(r.size == size[r.doc_id] and r.taken <= 2 * r.size for r in got)
    total = sum(size.values())
    targets = {source[r.doc_id]: (r.target, r.source_size) for r in got}
    assert abs(sum(t for t, _ in targets.values()) - 1.5 * total) < 1e-6 * total
    open_ = {s: t / w for (s, w) in zip(["s1", "s2", "s3", "s4", "tiny", None], [3, 1, 2, 3, 1, 2])
             for t, room in [targets[s]] if t < 2 * room - 1e-6}
    assert max(open_.values()) - min(open_.values()) < 1e-6 * total  # the others share one level
    for s, (target, _) in targets.items():
        assert abs(sum(r.taken for r in got if source[r.doc_id] == s) - target) <= 0.03 * total / 6


def test_mixing_meets_every_source_s_own_target(spark):
    sizes = {"large": [9000] * 40, "second": [7000] * 30, "third": [8000] * 20, None: [3, 4], "empty": [0]} | {
        f"small{i}": [10 + i, 20, 5 * i] for i in range(9)}
    rows = [(i, "w " * n, s) for i, (s, n) in enumerate((s, n) for s, all_ in sizes.items() for n in all_)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, source string")
    block = sum(map(sum, sizes.values())) // len(sizes) // mixing.BLOCKS
    assert block > 60  # longer than any small source
    got = mixing.mix_sources(frame).collect()
    for source, size in sizes.items():
        docs = [r for r in got if rows[r.doc_id][2] == source]
        taken = sum(r.taken for r in docs)
        assert abs(taken - docs[0].target) <= block / 2
        if sum(size) < block:
            assert taken == docs[0].target == 2 * sum(size)
    slots = mixing.schedule(mixing.source_targets(frame.selectExpr("source", "size(split(text, ' ')) - 1L size"))).collect()
    assert {r.source for r in slots} == set(sizes) - {"empty"}


def test_mixing_no_documents(spark):
    assert mixing.mix_sources(spark.createDataFrame([], "doc_id long, text string, source string")).collect() == []


def test_stages_keep_missing_and_repeated_ids(spark, sf001):
    item = spark.read.parquet(f"{sf001}/benchmark.parquet").orderBy("item_id").first().text
    text = lambda name: " ".join(f"{name}{i}" for i in range(60))
    rows = [(None, text("a")), (None, text("b")), (None, text("b") + " more"), (None, text("c")), (5, text("c") + " more"),
            (7, text("d")), (7, text("e")), (7, text("e")), (None, item), (7, item + " more")]
    docs = spark.createDataFrame([(i, t, "en", "web", len(t)) for i, t in rows],
                                 "doc_id long, text string, lang string, source string, n_chars long")
    stages = dict(corpus_pipeline.STAGES)
    once = stages["near_duplicates"](spark, docs, sf001)
    got = sorted((r.doc_id or 0, r.text.split()[0]) for r in once.collect())
    assert once.schema["doc_id"].dataType == docs.schema["doc_id"].dataType
    assert got == sorted([(0, "a0"), (0, "b0"), (5, "c0"), (7, "d0"), (7, "e0"), (7, item.split()[0])])
    clean = stages["benchmarks"](spark, docs, sf001)
    assert sorted(r.text for r in clean.collect()) == sorted(t for _, t in rows[:8])
    mixed = stages["mixing"](spark, once, sf001).collect()
    assert {(r.doc_id, r.text) for r in mixed} == {(r.doc_id, r.text) for r in once.collect()}


def test_pipeline_keeps_clean_documents(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    stages = dict(corpus_pipeline.STAGES)
    kept = stages["language"](spark, docs, sf001)
    assert kept.columns == docs.columns and kept.count() == docs.where("text rlike '\\\\p{L}'").count()
    index = corpus_pipeline.run(spark, sf001)
    assert index.count() > 500 and index.where("n_tokens < 1").count() == 0


def test_nearest_never_broadcasts_the_repeated_queries(spark, monkeypatch):
    monkeypatch.setattr(nearest, "SHARD", 50)
    vectors = np.random.default_rng(4).normal(size=(600, 8))
    frame = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    found = nearest.nearest(frame, frame.where("vec_id % 50 = 0"))
    got = {(r.query_id, r["rank"]): r.vec_id for r in found.collect()}
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    for q in range(0, 600, 50):
        best = [i for i in np.argsort(-(unit @ unit[q])) if i != q][:5]
        assert [got[q, rank] for rank in range(1, 6)] == best
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()
