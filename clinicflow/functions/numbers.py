"""Numeric guards, money formatting and report percentages."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain unsigned decimal: ASCII digits, optionally a dot and more digits, nothing else
# (no sign, exponent, comma, space or trailing newline).
PLAIN_DECIMAL_RE = r"\A[0-9]+(\.[0-9]+)?\z"


def is_plain_decimal(text: Column) -> Column:
    return text.rlike(PLAIN_DECIMAL_RE)


def guarded_decimal(text: Column, precision: int = 18, scale: int = 6) -> Column:
    """Cast text to decimal only when it is a plain unsigned decimal; otherwise NULL."""
    return F.when(is_plain_decimal(text), text.try_cast(f"decimal({precision},{scale})"))


def format_money(amount: Column) -> Column:
    """Whole units, rounded half away from zero, with comma thousands separators.

    1234.50 -> '1,235'; -1234.5 -> '-1,235'; NULL -> NULL.
    """
    return F.format_number(F.round(amount.cast("decimal(38,2)"), 0), 0)


def trunc_div(numerator: Column, denominator: Column) -> Column:
    """Exact integer division truncating toward zero (as SQL integer division); NULL on d = 0."""
    n, d = numerator.cast("bigint"), denominator.cast("bigint")
    exact = (F.abs(n) - F.pmod(F.abs(n), F.abs(d))) / F.abs(d)
    return (F.signum(n) * F.signum(d) * exact).cast("bigint")


def percent_truncated(numerator: Column, denominator: Column) -> Column:
    """Integer percentage 100*n/d truncated toward zero; 0 when d is 0."""
    return F.when(denominator == 0, F.lit(0).cast("bigint")).otherwise(
        trunc_div(F.lit(100) * numerator.cast("bigint"), denominator))


def percent_rounded(numerator: Column, denominator: Column) -> Column:
    """Percentage 100*n/d rounded half away from zero to an integer; 0 when d is 0."""
    ratio = (numerator.cast("decimal(20,0)") * F.lit(100)) / denominator.cast("decimal(20,0)")
    return F.when(denominator == 0, F.lit(0).cast("bigint")).otherwise(
        F.round(ratio, 0).cast("bigint"))
