"""JSON text extraction that never fails on malformed input.

Documents are parsed once per row into a Variant (`try_parse_json`); malformed text gives NULL
rather than an error. Paths use `$.a.b` syntax.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from clinicflow.functions.numbers import PLAIN_DECIMAL_RE


def parse(doc: Column | str) -> Column:
    """JSON text to Variant; NULL when malformed."""
    return F.try_parse_json(doc)


def is_object(doc: Column | str) -> Column:
    """True when the text is a well-formed JSON object; NULL text gives NULL."""
    return F.schema_of_variant(parse(doc)).startswith("OBJECT")


def text_at(variant: Column, path: str) -> Column:
    """Scalar at `path` as text (strings unquoted, numbers printed); NULL if missing or JSON null."""
    return F.try_variant_get(variant, path, "string")


def json_text(doc: Column | str, path: str) -> Column:
    """Text at `path` of a JSON text column; NULL when the text is NULL, malformed or lacks it."""
    return text_at(parse(doc), path)


def plain_decimal_at(variant: Column, path: str, precision: int = 18, scale: int = 6) -> Column:
    """Decimal at `path`, kept only when its text is a plain unsigned decimal.

    Strings are tested as stored. Bare JSON numbers are tested as written: integers and
    plain decimals pass (a sign fails), while a number written with an exponent is held as a
    double by the Variant and is rejected, as its written text would be.
    """
    kind = F.schema_of_variant(F.try_variant_get(variant, path, "variant"))
    text = text_at(variant, path)
    ok = text.rlike(PLAIN_DECIMAL_RE) & ~F.coalesce(kind.isin("DOUBLE", "FLOAT"), F.lit(False))
    return F.when(ok, text.try_cast(f"decimal({precision},{scale})"))
