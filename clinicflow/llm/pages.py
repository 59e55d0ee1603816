"""Main text of web pages: the stretch of a page's tokens with the largest score.

Words score positive and tags negative. How much follows from labelled pages, which mark their
article: a word counts by how often words of its element are article text, and a tag by how
often it stands outside. One linear scan finds the best contiguous region. Elements inside it
that are no part of an article, such as forms or reader comments, are left out.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinicflow.llm.texts import map_texts, read_table, sample_texts

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|title|svg|iframe|select|button)\b.*?(?:</\1\s*>|\Z)"
    r"|<[!?][^>]*>|<(/?)([a-z][\w:-]*)((?:\"[^\"]*\"|'[^']*'|[^>\"'])*)>|([^<]+|<)", re.S | re.I)
HINT = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)

#: Elements that never hold article text, and the class, id or role words that say the same.
ASIDE = {"nav", "header", "footer", "aside", "form", "menu", "dialog"}
ASIDE_HINT = re.compile(
    r"(?:^|[\s_-])(?:ads?|adverts?|advertisement|sponsored|promo|comments?|replies|sidebar|menu|nav|navigation|navbar|breadcrumbs?"
    r"|footer|header|cookies?|notice|banner|newsletter|subscribe|share|social|related|popup|consent|search)(?:$|[\s_-])", re.I)
INLINE = {"a", "abbr", "b", "bdi", "bdo", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins", "kbd", "mark",
          "q", "s", "samp", "small", "span", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}

#: Weight of a word or tag seen only inside or only outside of articles; pages to learn from and their length.
WORD, TAG, SAMPLE_PAGES, SAMPLE_CHARS = 1.0, -8.0, 1_000, 200_000


def tokens(html: str) -> Iterator[tuple[str, str, bool, str]]:
    """(tag or "", innermost element, inside an element that is no article text, text) in page order.

    Closing tags read "/name". An element left open ends with the one around it.
    """
    stack: list[tuple[str, bool]] = [("", False)]
    for m in TOKEN.finditer(html):
        closing, name, attributes, text = m.group(2, 3, 4, 5)
        if text is not None:
            yield "", stack[-1][0], stack[-1][1], text
        elif name:
            name = name.lower()
            if closing:
                depth = next((i for i in range(len(stack) - 1, 0, -1) if stack[i][0].split(".")[0] == name), 0)
                inside = stack[-1][1]
                if depth:
                    del stack[depth:]
                yield f"/{name}", stack[-1][0], inside, ""
            else:
                hints = " ".join(filter(None, (g for h in HINT.findall(attributes) for g in h)))
                aside = name in ASIDE or bool(hints and name not in ("html", "body", "article", "main") and ASIDE_HINT.search(hints))
                if name == "p" and stack[-1][0] == "p":
                    stack.pop()
                inside = stack[-1][1] or aside
                if name not in VOID and not attributes.endswith("/") and name not in INLINE:
                    stack.append((f"{name}.{hints}" if hints else name, inside))
                yield name, stack[-1][0], inside, ""


def learn_weights(pages: list[str]) -> dict[str, float]:
    """Token weights from pages that mark one article: "#element" for words, "name" for tags."""
    inner, outer = Counter(), Counter()
    for html in pages:
        depth = 0
        for tag, element, _, text in tokens(html):
            depth -= tag == "/article"
            key, n = (tag, 1) if tag else (f"#{element}", len(text.split()))
            (inner if depth > 0 else outer)[key] += n
            depth += tag == "article"
    share = {k: (inner[k] + 0.01) / (inner[k] + outer[k] + 0.02) for k in inner | outer}
    return {k: WORD * s if k[0] == "#" else TAG * (1 - s) - 0.01 for k, s in share.items()}


def main_text(html: str | None, weights: dict[str, float]) -> str:
    """The text of the best region; an element or tag not seen in learning gets a mean weight."""
    parts = list(tokens(html)) if html else []
    best = total = 0.0
    first = start = end = 0
    for i, (tag, element, aside, text) in enumerate(parts):
        if tag:
            total += weights.get(tag, TAG / 8)
        elif not aside:
            total += weights.get(f"#{element}", WORD / 2) * len(text.split())
        if total <= 0:
            total, first = 0.0, i + 1
        elif total > best:
            best, start, end = total, first, i + 1
    out = []
    for tag, _, aside, text in parts[start:end]:
        if not aside:
            out.append(unescape(text) if not tag else "" if tag.strip("/") in INLINE else " ")
    return " ".join("".join(out).split())


def train(pages: DataFrame) -> dict[str, float]:
    """Learn from about SAMPLE_PAGES of the pages that mark exactly one article, chosen by a hash; copies count once."""
    marked = pages.where(F.length("html").between(1, SAMPLE_CHARS) & (F.size(F.split("html", "(?i)<article")) == 2))
    return learn_weights(sorted(r.html for r in sample_texts(marked, "html", SAMPLE_PAGES).collect()))


def extract_main_text(pages: DataFrame, weights: dict[str, float]) -> DataFrame:
    """Per page: page_id, url, text and n_chars. Null or empty html gives an empty text."""
    def make():
        def compute(htmls):
            texts = [main_text(h, weights) for h in htmls]
            return {"text": texts, "n_chars": list(map(len, texts))}
        return compute

    return map_texts(pages, ["page_id", "url"], "html", make, "text string, n_chars long")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page of `folder`, with weights learned from its own labelled pages."""
    pages = read_table(spark, folder, "pages")
    return extract_main_text(pages, train(pages))
