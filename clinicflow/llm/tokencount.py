"""Token counts of whole texts by a byte-level BPE vocabulary compiled to a counting transducer.

The transducer reads the UTF-8 bytes of a word and each transition carries how many tokens the
encoding gains (or loses, when tokens merge) by that byte. It is deterministic: the encoding of
a prefix has exactly one last token, so a state needs only the starts from which a longer token
may still grow, with the last token before each. States are built when first reached.

At white space the automaton is back in its start state whatever it read before, so the state
map of every chunk between such points is constant and composing the chunk maps by a prefix
scan is a running sum of their counts. Repeated chunks are run once.
"""

from __future__ import annotations

import functools
import json
import os
import re

import numpy as np
import regex
from pyspark.sql import DataFrame, SparkSession

from clinicflow.llm.texts import SPACE, map_texts, read_table

#: How the vocabulary's published pattern divides a text before merging.
WORD = regex.compile(
    rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{SPACE}\p{{L}}\p{{N}}]+|[{SPACE}]+")
#: Chunks that can be divided apart: a run without white space and one space before it, or
#: white space up to that.
CHUNK = re.compile(rf" ?[^{SPACE}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+")

#: States and pair checks, and chunks, that a worker keeps before it starts afresh; this bounds memory only.
MAX_STATES, MAX_CHUNKS = 600_000, 400_000


def byte_letters() -> list[str]:
    """The printable letter that byte-level vocabularies write for each byte."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return [chr(b) if b in plain else chr(next(spare)) for b in range(256)]


class CountingTransducer:
    """Counts the tokens of single words by the merges of a byte-level BPE tokenizer file."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        self.letters = byte_letters()
        self.tokens = set(spec["model"]["vocab"])
        self.prefixes = {t[:i] for t in self.tokens for i in range(1, len(t))}
        self.merge = Tokenizer.from_file(path).model.tokenize
        self.special = [t["content"] for t in spec["added_tokens"]]
        self.reset()

    def reset(self) -> None:
        self.states: dict[tuple, dict] = {}
        self.pairs: dict[tuple[str, str], bool] = {}
        self.start = self.state(((("", ""), 0),))

    def state(self, live: tuple) -> dict:
        """`live`: ((text since a possible token start, last token before it), tokens since)."""
        if live not in self.states:
            self.states[live] = {-1: live}
        return self.states[live]

    def stays(self, left: str, right: str) -> bool:
        """True if the two tokens stand side by side in an encoding."""
        if not left:
            return True
        key = (left, right)
        if key not in self.pairs:
            self.pairs[key] = [t.value for t in self.merge(left + right)] == [left, right]
        return self.pairs[key]

    def grow(self, state: dict, byte: int) -> tuple[dict, int]:
        """Build the transition of `state` on `byte`."""
        letter = self.letters[byte]
        live = [((text + letter, last), since) for (text, last), since in state[-1]]
        token, since = next((text, since) for (text, last), since in live
                            if text in self.tokens and self.stays(last, text))
        gain = 1 - since
        state[byte] = self.state(tuple(
            [(x, n + gain) for x, n in live if x[0] in self.prefixes] + [(("", token), 0)])), gain
        return state[byte]

    def count(self, word: bytes) -> int:
        state, n = self.start, 0
        for byte in word:
            state, gain = state.get(byte) or self.grow(state, byte)
            n += gain
        return n


@functools.lru_cache(maxsize=1)
def token_counter(path: str):
    """A function from whole texts to their token counts; tasks of one worker process share it."""
    machine = CountingTransducer(path)
    special = re.compile("|".join(map(re.escape, machine.special)) or r"(?!)")

    class Counts(dict):
        """Tokens of every chunk looked up so far."""

        def __missing__(self, chunk: str) -> int:
            self[chunk] = n = sum(machine.count(w.encode()) for w in WORD.findall(chunk))
            return n

    known = Counts()

    def counts(texts: list[str]) -> np.ndarray:
        chunks: list[str] = []
        ends, extra = np.zeros(len(texts), np.int64), np.zeros(len(texts), np.int64)
        for i, text in enumerate(texts):
            parts = special.split(text)
            extra[i] = len(parts) - 1
            for part in parts:
                chunks += CHUNK.findall(part)
            ends[i] = len(chunks)
        if len(machine.states) + len(machine.pairs) > MAX_STATES:
            machine.reset()
        if len(known) > MAX_CHUNKS:
            known.clear()
        each = np.fromiter(map(known.__getitem__, chunks), np.int64, len(chunks))
        total = np.concatenate([[0], np.cumsum(each)])[np.concatenate([[0], ends])]
        return np.diff(total) + extra

    return counts


def count_tokens(docs: DataFrame, tokenizer: str, limit: int = 1024) -> DataFrame:
    """Per document: doc_id, n_bytes (UTF-8), n_tokens, and over_limit (more than `limit`).

    `tokenizer` is the path of a byte-level BPE file of the tokenizers library, readable on
    every executor. Counts equal that library's without added special tokens; a special
    token's own string inside a text counts one. A null text counts as empty; repeated rows
    each give a row.
    """
    def make():
        def compute(texts, counts=token_counter(tokenizer)):
            texts = [t or "" for t in texts]
            n = counts(texts)
            return {"n_bytes": [len(t.encode()) for t in texts], "n_tokens": n,
                    "over_limit": n > limit}

        return compute

    return map_texts(docs, ["doc_id"], "text", make,
                     "n_bytes long, n_tokens long, over_limit boolean")


def document_token_counts(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Token counts of every document of `folder`, by default with $TOKENIZER_DIR's byte BPE."""
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return count_tokens(read_table(spark, folder, "documents"), path)
