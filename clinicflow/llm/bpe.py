"""Byte-level BPE as a streaming transducer: ids leave as soon as no later text can change them.

How a text goes on can change the encoding of a word only near its end. Merges apply in the order
of the list, and each one moves the first place that depends on what follows left by its own left
part. The next merge to do so needs a right part that starts with that left part. The heaviest
chain of such merges is the lookahead: tokens that end further back are stable.

So a long word is encoded through a window a little wider than the lookahead, and a text in pieces
of bounded size. The decoder takes the same pieces of ids and carries at most one cut character.
"""

from __future__ import annotations

import codecs
import hashlib
import json
import os
from array import array
from collections.abc import Iterable, Iterator

import numpy as np
import regex
from pyspark.sql import DataFrame, SparkSession

from clinicflow.llm.texts import SPACE, map_texts, read_table
from clinicflow.llm.tokencount import CHUNK, WORD, byte_letters

#: The last place in a stretch where white space follows other text. No chunk goes over it.
LAST_CUT = regex.compile(rf"(?r)(?<=[^{SPACE}])[{SPACE}]")

#: Characters of a piece, characters that a window of a long word goes on by, and chunks kept in memory.
PIECE, WINDOW, MAX_KNOWN = 1 << 16, 1 << 8, 800_000


def lookahead(merges: Iterable[tuple[str, str]]) -> int:
    """Bytes after a token's end from which on it is sure to stay, whatever follows."""
    reach: dict[str, int] = {}
    for left, right in merges:
        before = max((reach.get(right[:i], 0) for i in range(1, len(right) + 1)), default=0)
        reach[left] = max(reach.get(left, 0), before + len(left))
    return max(reach.values(), default=0)


class Transducer:
    """Encodes and decodes by the merge list of a byte-level BPE file of the tokenizers library."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in spec["model"]["merges"]]
        self.ranks = {pair: i for i, pair in enumerate(merges)}
        self.lookahead = lookahead(merges)
        self.ids = spec["model"]["vocab"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.any_special = regex.compile("|".join(map(regex.escape, self.special)) or r"(?!)")
        letters = byte_letters()
        self.letters, of_letter = dict(enumerate(letters)), {c: i for i, c in enumerate(letters)}
        self.bytes = {i: bytes(of_letter[c] for c in t) if of_letter.keys() >= set(t) else t.encode()
                      for t, i in (self.ids | self.special).items()}
        self.known: dict[str, bytes] = {}

    def merge(self, word: str) -> list[str]:
        """The tokens of `word`, written in byte letters, by all merges in order of rank, leftmost first."""
        parts, rank, never = list(word), self.ranks.get, len(self.ranks)
        ranks = [rank(pair, never) for pair in zip(word, word[1:])]
        while ranks and (least := min(ranks)) < never:
            i = ranks.index(least)
            del ranks[i]
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
            if i:
                ranks[i - 1] = rank((parts[i - 1], parts[i]), never)
            if i < len(ranks):
                ranks[i] = rank((parts[i], parts[i + 1]), never)
        return parts

    def in_letters(self, text: str) -> str:
        return text.encode().decode("latin-1").translate(self.letters)

    def chunk(self, chunk: str) -> bytes:
        """The ids of a chunk as bytes; short chunks and the words in them are merged once."""
        if len(chunk) > WINDOW:
            return b"".join(self.long_chunk(chunk, 0, len(chunk)))
        if chunk not in self.known:
            words = WORD.findall(chunk)
            ids = (b"".join(map(self.chunk, words)) if len(words) > 1 else
                   array("I", map(self.ids.__getitem__, self.merge(self.in_letters(chunk)))).tobytes())
            if len(self.known) >= MAX_KNOWN:
                self.known.clear()
            self.known[chunk] = ids
        return self.known[chunk]

    def long_chunk(self, text: str, start: int, end: int) -> Iterator[bytes]:
        """The ids of the chunk text[start:end], word by word."""
        for m in WORD.finditer(text, start, end):
            if m.end() - m.start() > WINDOW:
                yield from self.long_word(text, *m.span())
            else:
                yield self.chunk(m[0])

    def long_word(self, text: str, start: int, end: int) -> Iterator[bytes]:
        """The ids of the word text[start:end], a window at a time."""
        held = ""
        for at in range(start, end, WINDOW):
            held += self.in_letters(text[at:min(end, at + WINDOW)])
            stable = len(held) - self.lookahead if at + WINDOW < end else len(held)
            size, found = 0, array("I")
            for token in self.merge(held):
                if size + len(token) > stable:
                    break
                size += len(token)
                found.append(self.ids[token])
            held = held[size:]
            yield found.tobytes()

    def stretch(self, text: str, start: int, end: int) -> Iterator[bytes]:
        """The ids of text[start:end], which holds no special token."""
        while start < end:
            stop = min(end, start + PIECE)
            cut = None if stop == end else LAST_CUT.search(text, start + 1, stop)
            if cut or stop == end:
                stop = cut.start() if cut else end
                yield b"".join(map(self.chunk, CHUNK.findall(text, start, stop)))
            else:  # a single chunk, of any length
                stop = CHUNK.match(text, start, end).end()
                yield from self.long_chunk(text, start, stop)
            start = stop

    def encode(self, text: str) -> Iterator[np.ndarray]:
        """The ids of `text` in pieces of bounded size."""
        at = 0
        for m in self.any_special.finditer(text):
            yield from (np.frombuffer(ids, np.uint32) for ids in self.stretch(text, at, m.start()))
            yield np.array([self.special[m[0]]], np.uint32)
            at = m.end()
        yield from (np.frombuffer(ids, np.uint32) for ids in self.stretch(text, at, len(text)))

    def decode(self, pieces: Iterable[np.ndarray]) -> Iterator[str]:
        """The text of ids that come in pieces; bytes that are no text become U+FFFD."""
        state = codecs.getincrementaldecoder("utf-8")("replace")
        for ids in pieces:
            yield state.decode(b"".join(map(self.bytes.__getitem__, ids.tolist())))
        yield state.decode(b"", final=True)


def round_trips(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Encode each text, decode its ids, and return doc_id, n_tokens, ids_sha256 and decoded_sha256.

    `tokenizer` is the path of a byte-level BPE file, readable on every executor. Ids equal those of
    the tokenizers library without added special tokens; a special token's own string inside a text
    is that token. ids_sha256 is the hash of the decimal ids with commas between them. A null text
    counts as empty; repeated rows each give a row.
    """
    def make():
        machine = Transducer(tokenizer)
        names = {i: b",%d" % i for i in machine.bytes}

        def digest(text: str) -> tuple[int, str, str]:
            count, ids_hash, text_hash = 0, hashlib.sha256(), hashlib.sha256()

            def watched():
                nonlocal count
                for ids in machine.encode(text):
                    decimal = b"".join(map(names.__getitem__, ids.tolist()))
                    ids_hash.update(decimal if count else decimal[1:])
                    count += len(ids)
                    yield ids

            for decoded in machine.decode(watched()):
                text_hash.update(decoded.encode())
            return count, ids_hash.hexdigest(), text_hash.hexdigest()

        def compute(texts):
            n, ids, decoded = zip(*(digest(t or "") for t in texts))
            return {"n_tokens": n, "ids_sha256": ids, "decoded_sha256": decoded}

        return compute

    return map_texts(docs, ["doc_id"], "text", make, "n_tokens long, ids_sha256 string, decoded_sha256 string")


def document_round_trips(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Round trips of every document of `folder`, by default with $TOKENIZER_DIR's byte BPE."""
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return round_trips(read_table(spark, folder, "documents"), path)
