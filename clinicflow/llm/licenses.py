"""License detection by ordered signature rules on whole texts.

Sentences of license texts, standard headers and links are one rule each, and so is every
license name in each of the phrases that state a license; rules are ordered by how definite they
are. A rule runs only on texts that hold its keywords. Detections that lie within one of a more
definite or longer rule are dropped, and so is a name without a version where one with it stands.
"""

from __future__ import annotations

import re
from collections import defaultdict
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from clinicflow.llm.signatures import SIGNATURES
from clinicflow.llm.texts import map_texts, read_table

#: Lower-cased ASCII letters, digits and all bytes of other characters are words; the rest parts them.
WORD_BYTES = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))

#: Phrases that every scan reports wherever their words stand, with their labels.
BASE = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}

#: License names as their words are written, by label: (keyword, pattern).
NAMES = {
    "mit": ("mit", r"mit"),
    "mit-0": ("mit", r"mit (?:0|no attribution)"),
    "apache": ("apache", r"apache(?: software)?"),
    "apache-1": ("apache", r"apache(?: software)?(?: license)?(?: version)? 1(?: [01])?"),
    "apache-2": ("apache", r"apache(?: software)?(?: license)?(?: version)? 2(?: 0)?"),
    "bsd": ("bsd", r"bsd"),
    "bsd-2": ("bsd", r"(?:bsd 2 clause|2 clause bsd|simplified bsd|freebsd)"),
    "bsd-3": ("bsd", r"(?:bsd 3 clause|3 clause bsd|new bsd|modified bsd|revised bsd)"),
    "bsd-4": ("bsd", r"(?:bsd 4 clause|4 clause bsd|original bsd)"),
    "0bsd": ("bsd", r"(?:0bsd|zero clause bsd)"),
    "isc": ("isc", r"isc"),
    "zlib": ("zlib", r"zlib(?: libpng)?"),
    "boost-1": ("boost", r"boost(?: software)?(?: license)?(?: version)? ?1(?: 0)?"),
    "gpl-2": ("gpl", r"(?:gnu )?gpl(?: version)? ?v?2(?: 0)?(?: only| or later)?"),
    "gpl-3": ("gpl", r"(?:gnu )?gpl(?: version)? ?v?3(?: 0)?(?: only| or later)?"),
    "gpl": ("gpl", r"(?:gnu )?gpl"),
    "gpl-long": ("general public", r"(?:gnu )?general public"),
    "lgpl-2": ("lgpl", r"(?:gnu )?lgpl(?: version)? ?v?2(?: [01])?(?: only| or later)?"),
    "lgpl-3": ("lgpl", r"(?:gnu )?lgpl(?: version)? ?v?3(?: 0)?(?: only| or later)?"),
    "lgpl": ("lgpl", r"(?:gnu )?lgpl"),
    "lgpl-long": ("general public", r"(?:gnu )?(?:lesser|library) general public"),
    "agpl-3": ("agpl", r"(?:gnu )?agpl(?: version)? ?v?3(?: 0)?(?: only| or later)?"),
    "agpl": ("agpl", r"(?:gnu )?agpl"),
    "agpl-long": ("affero", r"(?:gnu )?affero general public"),
    "fdl-1": ("free documentation", r"gnu free documentation"),
    "mpl-1": ("mpl", r"mpl(?: version)? 1(?: [01])?"),
    "mpl-2": ("mpl", r"mpl(?: version)? 2(?: 0)?"),
    "mpl": ("mpl", r"mpl"),
    "mpl-long": ("mozilla", r"mozilla public"),
    "epl": ("epl", r"epl"),
    "epl-long": ("eclipse", r"eclipse public"),
    "epl-1": ("eclipse", r"(?:eclipse public(?: license)?(?: version)? 1(?: 0)?)"),
    "epl-2": ("eclipse", r"(?:eclipse public(?: license)?(?: version)? 2(?: 0)?)"),
    "cddl-1": ("cddl", r"cddl(?: version)?(?: 1(?: [01])?)?"),
    "eupl-1": ("eupl", r"eupl(?: version)?(?: 1(?: [012])?)?"),
    "artistic-2": ("artistic", r"artistic(?: license)?(?: version)? 2(?: 0)?"),
    "artistic-1": ("artistic", r"artistic(?: license)?(?: version)? 1(?: 0)?"),
    "unlicense": ("unlicense", r"unlicense"),
    "wtfpl": ("wtfpl", r"wtfpl"),
    "postgresql": ("postgresql", r"postgresql"),
    "python-2": ("python", r"python software foundation"),
    "openssl": ("openssl", r"openssl"),
    "ofl-1": ("open font", r"(?:sil )?open font(?: license)?(?: version)?(?: 1(?: [01])?)?"),
    "ms-pl": ("microsoft public", r"microsoft public"),
    "odbl-1": ("open database", r"open database"),
    "pddl-1": ("public domain dedication", r"public domain dedication and"),
    "cc0-1": ("cc0", r"cc0(?: 1(?: 0)?)?"),
    "cc-by": ("cc by", r"cc by(?: [1234] [05])?(?! n[cd]| sa)"),
    "cc-by-sa": ("cc by sa", r"cc by sa(?: [1234] [05])?"),
    "cc-by-nd": ("cc by nd", r"cc by nd(?: [1234] [05])?"),
    "cc-by-nc": ("cc by nc", r"cc by nc(?: [1234] [05])?(?! nd| sa)"),
    "cc-by-nc-sa": ("cc by nc sa", r"cc by nc sa(?: [1234] [05])?"),
    "cc-by-nc-nd": ("cc by nc nd", r"cc by nc nd(?: [1234] [05])?"),
    "cc-by-long": ("creative commons", r"creative commons attribution(?: [1234] [05])?(?! non| no | share)"),
    "cc-by-sa-long": ("creative commons", r"creative commons attribution share ?alike(?: [1234] [05])?"),
    "cc-by-nc-long": ("creative commons", r"creative commons attribution non ?commercial(?: [1234] [05])?(?! share| no)"),
    "cc-by-nc-sa-long": ("creative commons", r"creative commons attribution non ?commercial share ?alike(?: [1234] [05])?"),
    "cc-by-nd-long": ("creative commons", r"creative commons attribution no ?deriv\w*(?: [1234] [05])?"),
}

#: Bytes of the blocks by which detections find those around them; most detections are shorter.
BLOCK = 128

#: How sure a signature makes a detection.
SIGNED = 0.9

#: Phrases around a name, the most definite first: keyword, pattern, and how sure each makes a detection.
PHRASES = [
    ("spdx", r"spdx license identifier {}", 1.0),
    (" under ", r"(?:licen[sc]ed|released|distributed|published|shared|provided|available|made available)"
     r"(?: to you)? under (?:the |an? )?(?:terms of (?:the )?)?{}", 0.95),
    ("subject to", r"subject to (?:the )?(?:terms (?:and conditions )?of (?:the )?)?{} (?:public )?licen[sc]e", 0.9),
    (" under ", r"under (?:the |an? )?(?:terms of (?:the )?)?{} (?:public )?licen[sc]e", 0.9),
    ("licen", r"licen[sc]e (?:is )?(?:the )?{}", 0.7),
    ("licen", r"{} (?:public )?licen[sc]e", 0.6),
]


@dataclass(frozen=True)
class Rule:
    label: str
    priority: int
    keywords: frozenset[bytes]
    pattern: re.Pattern[bytes]
    confidence: float


def rule(label: str, priority: int, keywords: tuple[str, ...], pattern: str, confidence: float) -> Rule:
    # Starting with the space itself lets a search for plain words skip ahead.
    return Rule(label, priority, frozenset(k.encode() for k in keywords), re.compile(f" {pattern}(?= )".encode()), confidence)


RULES = [rule(label, 0, (keyword,), words, SIGNED)
         for keyword, signatures in SIGNATURES.items() for words, label in signatures.items()]
RULES += [rule(label.removesuffix("-long"), priority, (keyword, around), phrase.format(f"(?:{name})"), confidence)
          for priority, (around, phrase, confidence) in enumerate(PHRASES) for label, (keyword, name) in NAMES.items()]

KEYWORDS = frozenset().union(*(r.keywords for r in RULES))


def blocks(start: int, end: int) -> range:
    """The blocks of the text that a detection touches."""
    return range(start // BLOCK, end // BLOCK + 1)


def suppressed(found: list[tuple[int, int, Rule]]) -> list[tuple[int, int, Rule]]:
    """What remains of `found`, the most definite first.

    Kept detections are filed by the blocks they touch, so each one meets only those around it and
    the work grows with the number of detections, not with its square.
    """
    kept: list[tuple[int, int, Rule]] = []
    near: defaultdict[int, list[tuple[int, int, Rule]]] = defaultdict(list)
    for start, end, rule in sorted(found, key=lambda d: (d[2].priority, d[0] - d[1], d[0], d[2].label)):
        if not any(a <= start and end <= b for a, b, _ in near[start // BLOCK]):
            kept.append((start, end, rule))
            for block in blocks(start, end):
                near[block].append((start, end, rule))
    return [(start, end, rule) for start, end, rule in kept
            if not any(a < end and start < b and r.label.startswith(f"{rule.label}-")
                       for block in blocks(start, end) for a, b, r in near[block])]


def detections(words: bytes) -> list[tuple[int, int, Rule]]:
    """(start, end, rule) of what remains after suppression, in `words` with single spaces around each word."""
    present = {k for k in KEYWORDS if k in words}
    if not present:
        return []
    return suppressed([(m.start(), m.end(), r) for r in RULES if r.keywords <= present for m in r.pattern.finditer(words)])


def scan(text: str | None) -> tuple:
    """n_words, n_base, first_word, last_word, base_labels, labels and score of one text."""
    parts = text.encode("utf-8", "replace").lower().translate(WORD_BYTES).split() if text else []
    words = b" " + b" ".join(parts) + b" "
    places, base = [], set()
    for phrase, label in BASE.items():
        wanted = f" {phrase} ".encode()
        at = words.find(wanted)
        while at >= 0:
            places.append(at)
            base.add(label)
            at = words.find(wanted, at + 1)
    found = detections(words)
    first, last = (words.count(b" ", 0, f(places)) if places else None for f in (min, max))
    score = max([r.confidence for _, _, r in found] + [1.0] * bool(base), default=0.0)
    return (len(parts), len(places), first, last, ",".join(sorted(base)),
            ",".join(sorted(base | {r.label for _, _, r in found})), score)


def scan_licenses(docs: DataFrame) -> DataFrame:
    """Per document: doc_id, n_words, places of base phrases (n_base, first_word, last_word), labels and score.

    A null text counts as empty: no words, no labels, score 0. Repeated rows each give a row.
    """
    names = ["n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"]
    return map_texts(docs, ["doc_id"], "text", lambda: lambda texts: dict(zip(names, zip(*map(scan, texts)))),
                     "n_words long, n_base long, first_word long, last_word long, "
                     "base_labels string, labels string, score double")


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """License labels of every document of `folder`."""
    return scan_licenses(read_table(spark, folder, "documents"))
