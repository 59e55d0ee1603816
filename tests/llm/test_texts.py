"""Operators on whole texts, each against a brute-force version or the tokenizers library."""

import hashlib
import os
import random
import re
import zlib
from html.parser import HTMLParser

import numpy as np
import pytest
from tokenizers import Tokenizer

from clinicflow.llm import decontaminate, language, licenses, neardup, pages, repeats, tokencount, tokenfiles
from clinicflow.llm.components import connected_components

DOCS = "doc_id long, text string"
# Made up for the tests: odd signs, special strings, contractions, white space of all kinds.
ODD = ["", "  ", "it's we'll 'S 12 ab12cd!!! ..", "<|endoftext|>x  <|endoftext|>", "日本語 текст \x1c\x1d a　b  ",
       "é ́x ΑΣ. İ, ǅ.", " " * 300 + "x" + "=" * 200, "a" * 3000, " the\0unusualness", " the", "\0"]


def odd_texts(n=400):
    rng = random.Random(1)
    return ODD + ["".join(rng.choice("ab  \n'st,.!1éß€<>|\t日") for _ in range(rng.randint(1, 60))) for _ in range(n)]


def tokenizer(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_token_counts_equal_the_library(spark):
    texts, path = odd_texts(), tokenizer("byte_bpe_50k.json")
    rows = [(i, t) for i, t in enumerate(texts)] + [(None, None)]
    got = {r.doc_id: r for r in tokencount.count_tokens(spark.createDataFrame(rows, DOCS), path, limit=100).collect()}
    want = Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)
    assert [got[i].n_tokens for i in range(len(texts))] == [len(e.ids) for e in want]
    assert [got[i].over_limit for i in range(len(texts))] == [len(e.ids) > 100 for e in want]
    assert (got[None].n_bytes, got[None].n_tokens) == (0, 0)


def test_token_file_round_trip(spark, tmp_path):
    texts, path = odd_texts(), tokenizer("word_bpe_49k.json")
    rows = [(i, t) for i, t in enumerate(texts, -1)] + [(10_000, None)]
    random.Random(2).shuffle(rows)
    file = str(tmp_path / "ids")
    got = tokenfiles.encode_documents(spark.createDataFrame(rows, DOCS), path, path=file).orderBy("doc_id").collect()
    start = 0
    for row, (doc, text) in zip(got, sorted(rows), strict=True):
        ids = np.array(Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids + [2] if text else [2], "<u4")
        assert tuple(row) == (doc, start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
        if doc == 3:
            assert tokenfiles.document_ids(spark, file, doc).tolist() == ids.tolist()


def test_token_file_of_no_documents(spark):
    empty = spark.createDataFrame([], DOCS)
    assert tokenfiles.encode_documents(empty, tokenizer("word_bpe_49k.json")).collect() == []


def test_languages_held_out_and_code_switched(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    found = language.document_languages(spark, sf001).join(docs.select("doc_id", "lang"), "doc_id").collect()
    held = [r for r in found if r.held_out]
    assert len(held) > 200 and sum(r.lang == r.lang_pred for r in held) >= 0.97 * len(held)
    model = language.train(docs)
    pick = {r.lang: r.text for r in docs.where("length(text) > 400").collect()}
    mixed = " ".join(pick["en"].split()[:30] + pick["de"].split()[:30])
    rows = spark.createDataFrame([(1, mixed), (2, None), (3, "12 !"), (3, "12 !")], DOCS)
    got = sorted(language.identify_languages(rows, model, spans=True).collect())
    longest = sorted(got[0].spans, key=lambda s: -s.words)[:2]
    assert {s.lang for s in longest} == {"en", "de"}
    assert [(r.lang_pred, r.score) for r in got[1:]] == [("und", 0.0)] * 3


def test_training_samples_hold_each_text_once(spark, monkeypatch):
    rows = [("copied text", "en")] * 3000 + [(f"text number {i}", "en") for i in range(50)]
    frame = spark.createDataFrame(rows, "text string, lang string")
    learned = []
    monkeypatch.setattr(language, "fit", lambda texts, langs: learned.extend(texts))
    language.train(frame, sample_docs=51)
    assert sorted(learned) == sorted({t for t, _ in rows})
    monkeypatch.setattr(pages, "learn_weights", learned.append)
    pages.train(frame.selectExpr("concat('<article>', text, '</article>') html"))
    assert len(learned[-1]) == 51


def test_forward_backward_equals_enumeration():
    rng = np.random.default_rng(0)
    scores, moves = rng.normal(size=(4, 2)), rng.normal(size=(2, 2))
    total = np.zeros((4, 2))
    for path in np.ndindex(2, 2, 2, 2):
        weight = np.exp(sum(scores[i, k] for i, k in enumerate(path)) + sum(moves[a, b] for a, b in zip(path, path[1:])))
        for i, k in enumerate(path):
            total[i, k] += weight
    got = language.forward_backward(np.vstack([scores, scores[:1]]), np.array([4, 0, 1]), moves)
    assert np.allclose(got[:4], total / total.sum(axis=1, keepdims=True))


def linked(rows):
    """Smallest reachable doc_id of each document, comparing all pairs."""
    sets = {}
    for doc, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[doc] = {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    root = {d: d for d in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                    root[a] = root[b] = min(root[a], root[b])
    return {d: (len(s), root[d]) for d, s in sets.items()}


def near_copies(n, seed):
    rng = random.Random(seed)
    base = [rng.choice("abcdefgh") + str(i) for i in range(80)]
    rows = []
    for i in range(n):
        words = list(base)
        for _ in range(rng.randint(0, 5)):
            words[rng.randrange(80)] = f"x{rng.random()}"
        rows.append(" ".join(words))
    return rows


@pytest.mark.parametrize("short_list", [64, 3])
def test_near_duplicates_equal_all_pairs(spark, monkeypatch, short_list):
    monkeypatch.setattr(neardup, "SHORT_LIST", short_list)  # 3 sends the groups through the long lists
    texts = near_copies(40, 1) + near_copies(6, 2) + ["One two", "one TWO", "a b c d e f", None, "", " \t", "one two"]
    rows = [(i * 3 % 101, t) for i, t in enumerate(texts)]
    got = neardup.near_duplicates(spark.createDataFrame(rows, DOCS)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == linked(rows)
    assert all(r.kept == (r.doc_id == r.component_id) for r in got)


def test_near_duplicates_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(neardup, "TASK_SHINGLES", 500)
    rows = list(enumerate(near_copies(40, 3)))
    got = neardup.near_duplicates(spark.createDataFrame(rows, DOCS)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == linked(rows)


def test_many_texts_that_share_all_but_a_number():
    # Made-up notices: short ones are too different, long ones near copies of one another.
    short = [neardup.shingle_set(f"please note that member {i} has a new class today") for i in range(50_000)]
    assert list(neardup.spanning_links(short)) == []
    around = " ".join(f"w{i}" for i in range(20))
    long = [neardup.shingle_set(f"{around} {i} {around.upper()} end {around[::-1]}") for i in range(20_000)]
    assert len(set(neardup.spanning_links(long))) == len(long) - 1


def test_components_of_a_long_path(spark):
    edges = [(i, i + 1) for i in range(60)] + [(100, 100), (70, 80)]
    got = dict(connected_components(spark.createDataFrame(edges, "u long, v long")).collect())
    assert got == {i: 0 for i in range(61)} | {70: 70, 80: 70}


def repeated(rows):
    """Removal by a table of the first document of every 50-byte string."""
    data, first = [(d, (t or "").encode()) for d, t in rows], {}
    for doc, b in sorted(data):
        for s in range(len(b) - 49):
            first.setdefault(b[s:s + 50], doc)
    out = []
    for doc, b in data:
        gone = [False] * (len(b) + 1)
        for s in range(len(b) - 49):
            if first[b[s:s + 50]] < doc:
                gone[s:s + 50] = [True] * 50
        kept = bytes(x for x, g in zip(b, gone) if not g)
        spans = sum(g and not before for g, before in zip(gone, [False] + gone))
        out.append((doc, len(b), len(b) - len(kept), spans, hashlib.sha256(kept).hexdigest()))
    return sorted(out)


@pytest.mark.parametrize("chars", [500, 1_000_000])
def test_repeats_equal_brute_force(spark, monkeypatch, chars):
    monkeypatch.setattr(repeats, "SLICE_CHARS", chars)
    monkeypatch.setattr(repeats, "BUCKET_BYTES", 3000)
    rng = random.Random(3)
    base = "".join(rng.choice("abcdé") for _ in range(700))
    rows = [(i, "".join(base[(a := rng.randrange(650)):a + rng.randint(40, 200)] + rng.choice(["", "x"])
                        for _ in range(rng.randint(0, 4)))) for i in range(60)]
    rows += [(7, base), (7, base), (90, None), (91, "a" * 300), (92, "a" * 55), (93, "a" * 49)]
    assert sorted(map(tuple, repeats.remove_repeats(spark.createDataFrame(rows, DOCS)).collect())) == repeated(rows)


def test_repeats_of_no_documents(spark):
    assert repeats.remove_repeats(spark.createDataFrame([], DOCS)).collect() == []


def test_license_places_and_labels(spark):
    rows = [(1, "Used under the MIT License; under the mit license."), (2, "Licensed under CC BY-NC 4.0."), (3, None),
            (4, "SPDX-License-Identifier: GPL-3.0-or-later"), (5, "mit der Lizenz und under mit"), (6, "Apache License, Version 2.0")]
    got = {r.doc_id: r for r in licenses.scan_licenses(spark.createDataFrame(rows, DOCS)).collect()}
    assert (got[1].n_words, got[1].n_base, got[1].first_word, got[1].last_word, got[1].base_labels) == (9, 2, 1, 5, "mit")
    assert got[2].labels == "cc-by-nc" and got[4].labels == "gpl-3" and got[6].labels == "apache-2"
    assert (got[3].n_words, got[3].first_word, got[3].labels, got[3].score) == (0, None, "", 0.0)
    assert got[5].labels == ""


@pytest.mark.parametrize(("text", "labels"), [
    ("Released under the GPL.", "gpl"), ("It is licensed under the LGPL", "lgpl"), ("Distributed under the BSD license.", "bsd"),
    ("Permission is hereby granted, free of charge, to any person obtaining a copy", "mit"),
    ("Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software", "boost-1"),
    ("Redistribution and use in source and binary forms, with or without modification", "bsd"),
    ("under the terms of the GNU General Public License as published by the Free Software Foundation; either version 3 of", "gpl-3"),
    ("Licensed under the GNU Lesser General Public License v3.0", "lgpl-3"), ("Released under GPLv2", "gpl-2"),
    ("Used under the Apache License, Version 2.0", "apache-2"), ("https://creativecommons.org/licenses/by-sa/4.0/", "cc-by-sa"),
    ("This is free and unencumbered software released into the public domain.", "unlicense"),
    ("A general public debate on software under the bridge", ""),
])
def test_license_texts_headers_and_plain_names(text, labels):
    assert licenses.scan(text)[5] == labels


def test_license_suppression_equals_comparing_all_pairs():
    rng = random.Random(5)
    parts = ["licensed under the", "mit", "gpl", "license", "version 2", "or later", "cc by", "nc", "sa 4 0", "bsd", "3 clause",
             "spdx license identifier", "apache", "released under", "terms of the", "x"]
    for _ in range(200):
        words = f" {' '.join(rng.choices(parts, k=rng.randint(1, 60)))} ".encode()
        found = [(m.start(), m.end(), r) for r in licenses.RULES for m in r.pattern.finditer(words)]
        kept = []
        for a, b, rule in sorted(found, key=lambda d: (d[2].priority, d[0] - d[1], d[0], d[2].label)):
            if not any(c <= a and b <= d for c, d, _ in kept):
                kept.append((a, b, rule))
        kept = [(a, b, r) for a, b, r in kept
                if not any(c < b and a < d and other.label.startswith(f"{r.label}-") for c, d, other in kept)]
        assert licenses.detections(words) == kept


def test_a_text_of_many_license_statements():
    n = 50_000
    assert licenses.scan("Released under the MIT license. " * n)[:6] == (5 * n, n, 1, 5 * n - 4, "mit", "mit")
    assert len(licenses.detections(b" released under the mit license" * n + b" ")) == 2 * n


def test_license_signatures_hold_their_keywords():
    for keyword, signatures in licenses.SIGNATURES.items():
        for words in signatures:
            assert keyword in words and words.encode().translate(licenses.WORD_BYTES).split() == words.encode().split()


def test_block_max_search_equals_full_scores():
    rng = random.Random(0)
    words = [f"w{i}" for i in range(300)]
    items = [(i, " ".join(rng.choices(words, range(300), k=30))) for i in range(90)]
    index = decontaminate.ItemIndex.build(items)
    for _ in range(100):
        query = {index.terms[w.encode()] for w in rng.choice(items)[1].split() if rng.random() < 0.8}
        scores = dict.fromkeys(range(90), 0.0)
        for t in query:
            for n, x in index.postings[t]:
                scores[n] += x
        assert sorted(n for n, _ in index.search(sorted(query), 0.3)) == [n for n, x in scores.items() if x >= 0.3]


def test_contaminated_documents(spark):
    rng = random.Random(4)
    text = lambda n: " ".join(rng.choice("bcdfgh") + rng.choice("aeiou") + rng.choice("klmnp") + str(rng.randrange(40)) for _ in range(n))
    items = [(i, f"{text(20)}? {text(8)}.") for i in range(30)] + [(98, None), (99, " ")]
    docs = [(1, f"{text(500)} {items[3][1].upper()} {text(400)}"), (2, text(900)), (3, None), (4, ""), (5, items[7][1]),
            (6, f"{text(50)} {items[9][1].split('?')[0]} {text(50)}")]  # the question alone
    found = decontaminate.contaminated(spark.createDataFrame(docs, DOCS), spark.createDataFrame(items, "item_id long, text string"))
    assert {(r.doc_id, r.item_id) for r in found.collect()} == {(1, 3), (5, 7)}


def test_edited_copies_of_items_with_short_answers():
    rng = random.Random(6)
    common, items, copies = [f"c{i}" for i in range(30)], [], []
    for n in range(40):
        # Rare words at the end, so that a copy without them has lost much of its score.
        words = rng.choices(common, k=rng.randint(20, 40)) + [f"r{n}x{i}" for i in range(9)]
        answer = rng.randint(1, 3)
        items.append((n, f"{' '.join(words[:-answer])}? {' '.join(words[-answer:])}."))
        copies += [(n, words[:i] + ["new"] + words[i + 1:]) for i in range(len(words))]
        copies += [(n, words[:i] + ["new"] + words[i:]) for i in range(len(words))]
        copies += [(n, words[i:len(words) - k]) for i in range(4) for k in range(12)]
    index = decontaminate.ItemIndex.build(items)
    pad = " ".join(["pad"] * 37)
    found = {(i, n) for i, n, *_ in index.matches([f"{pad} {' '.join(w)} {pad}" for _, w in copies])}
    whole = [decontaminate.shingles(decontaminate.words_of(t)) for _, t in items]
    kept = {(i, n) for i, (n, w) in enumerate(copies)
            if len(whole[n] & decontaminate.shingles([x.encode() for x in w])) >= 0.75 * len(whole[n])}
    assert len(kept) > 3000 and kept <= found


def test_page_text(spark):
    body = "<article><h1>Head &amp; line</h1><p>One <b>bo</b>ld\n word.<form>no</form><div class='comments'>x</div><p>Two.</article>"
    page = f"<html><head><title>t</title></head><nav><a>m</a><a>n</a></nav>{body}<footer>f</footer><script>'</p>'</script></html>"
    rows = [(1, "u", page), (2, "u", None), (3, None, "")]
    frame = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = {r.page_id: (r.text, r.n_chars) for r in pages.extract_main_text(frame, pages.learn_weights([page] * 3)).collect()}
    want = "Head & line One bold word. Two."
    open_head = page.replace("</head>", "").replace("<nav>", "<body><nav>", 1)
    assert pages.main_text(open_head, pages.learn_weights([page] * 3)) == want
    assert got == {1: (want, len(want)), 2: ("", 0), 3: ("", 0)}


class ArticleText(HTMLParser):
    """The text of the article element by a full parse, without forms, scripts, asides and comments."""

    BLOCKS = {"article", "div", "p", "h1", "h2", "h3", "ul", "ol", "li", "section", "blockquote", "table", "tr", "td", "br", "pre"}

    def __init__(self, html):
        super().__init__()
        self.open, self.parts = [], []
        self.feed(html)
        self.close()

    def handle_starttag(self, tag, attrs):
        if tag in self.BLOCKS:
            self.parts.append(" ")
        if tag not in pages.VOID:
            hints = " ".join(v or "" for k, v in attrs if k in ("class", "id", "role"))
            self.open.append((tag, tag in ("form", "aside", "script", "style", "footer", "header", "nav", "button")
                              or tag != "article" and bool(pages.ASIDE_HINT.search(hints))))

    def handle_endtag(self, tag):
        if any(t == tag for t, _ in self.open):
            while self.open.pop()[0] != tag:
                pass
        if tag in self.BLOCKS:
            self.parts.append(" ")

    def handle_data(self, data):
        if any(t == "article" for t, _ in self.open) and not any(x for _, x in self.open):
            self.parts.append(data)


def test_page_texts_equal_their_articles(spark, sf001):
    table = [r for r in spark.read.parquet(f"{sf001}/pages.parquet").collect() if r.html and r.html.count("<article") == 1]
    got = {r.page_id: r.text for r in pages.page_texts(spark, sf001).collect()}
    same = sum(" ".join("".join(ArticleText(r.html).parts).split()) == got[r.page_id] for r in table)
    assert len(table) > 50 and same >= 0.98 * len(table)


def test_no_documents_and_one_very_long_text(spark, sf001):
    """Empty tables give no rows; a text of three million characters is read to its end."""
    long = "the quick brown fox " * 150_000 + "used under the mit license"
    items = spark.createDataFrame([(1, "a question of many words in all? and its answer here.")], "item_id long, text string")
    model = language.train(spark.read.parquet(f"{sf001}/documents.parquet"))
    empty, one = spark.createDataFrame([], DOCS), spark.createDataFrame([(1, long)], DOCS)
    for run in (neardup.near_duplicates, licenses.scan_licenses, repeats.remove_repeats,
                lambda d: language.identify_languages(d, model), lambda d: decontaminate.contaminated(d, items),
                lambda d: tokencount.count_tokens(d, tokenizer("byte_bpe_50k.json"))):
        assert run(empty).collect() == []
    assert licenses.scan_licenses(one).first().last_word == 600_001
    assert neardup.near_duplicates(one).first().n_shingles == 9
    assert tokencount.count_tokens(one, tokenizer("byte_bpe_50k.json")).first().n_tokens > 600_000
