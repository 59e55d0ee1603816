"""Text helpers with SQL-report semantics that differ from the obvious Spark call."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def concat_skip_nulls(*cols: Column) -> Column:
    """Concatenate, treating NULL parts as empty (never NULL itself)."""
    return F.concat_ws("", *cols)


def strip_first_match(text: Column, pattern: str) -> Column:
    """Remove only the leftmost match of `pattern` (Java regex), leaving later matches."""
    return F.regexp_replace(text, F.lit(r"(?s)\A(.*?)(?:" + pattern + ")"), F.lit("$1"))


def trim_spaces(text: Column) -> Column:
    """Trim leading and trailing U+0020 spaces only (tabs and U+3000 stay)."""
    return F.regexp_replace(text, r"\A +| +\z", "")


def rtrim_spaces(text: Column) -> Column:
    return F.regexp_replace(text, r" +\z", "")


def last_token(text: Column, sep: str = "-") -> Column:
    """Space-trimmed text after the last `sep` (the whole text when `sep` is absent)."""
    return trim_spaces(F.substring_index(text, sep, -1))


def titled_name(text: Column, title: str = "醫師", width: int = 5) -> Column:
    """Up to `width` characters ending with the first `title`; NULL when `title` is absent.

    '2診-林志明醫師' -> '林志明醫師'. When the title starts earlier than `width` characters
    in, fewer characters are returned.
    """
    pos = F.instr(text, title)
    head = F.substring(text, F.lit(1), pos + F.lit(len(title) - 1))
    start = F.greatest(F.length(head) - F.lit(width - 1), F.lit(1))
    return F.when(pos > 0, F.substring(head, start, F.lit(width)))


def matches(text: Column, pattern: str) -> Column:
    """Unanchored regex search; NULL text gives NULL (so filters drop it)."""
    return text.rlike(pattern)


def matches_ignore_case(text: Column, pattern: str) -> Column:
    return text.rlike("(?i)" + pattern)
