"""Staff display-name rules. Each report names staff its own way, so the rules stay separate."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from clinicflow.functions.text import concat_skip_nulls, strip_first_match

# Staff titles dropped from revenue-report names: doctor (only at the end), dietitian,
# health secretary.
TITLE_PATTERN = "醫師$|營養師|健康秘書"
DOCTOR_TITLE = "醫師"
# Placeholder nick name of accounts whose real name is in last/first name.
PLACEHOLDER_TOKEN = "tmpacct"


def name_history(nick: Column, last: Column, first: Column) -> Column:
    """Medication history: last name for short nick names, first name for long ones."""
    n = F.length(nick)
    return F.when(n < 5, last).when(n > 6, first).otherwise(nick)


def name_revenue(last: Column, first: Column, pattern: str = TITLE_PATTERN) -> Column:
    """Revenue report: last + first name with the first title removed once."""
    return strip_first_match(concat_skip_nulls(last, first), pattern)


def name_funnel(nick: Column, last: Column, first: Column,
                token: str = PLACEHOLDER_TOKEN) -> Column:
    """Conversion funnel: the first five-character name, else full name for placeholders."""
    return (F.when(F.length(nick) == 5, nick)
            .when(F.length(last) == 5, last)
            .when(F.length(first) == 5, first)
            .when(nick.contains(token), concat_skip_nulls(last, first))
            .otherwise(nick))


def name_renewal(cols: dict[str, Column], real: Column,
                 aliases: Sequence[tuple[str, str, str]] = ()) -> Column:
    """Renewal report: configured aliases (column, LIKE pattern, alias), else real name + 醫師."""
    expr = None
    for column, like, alias in aliases:
        cond = cols[column].like(like)
        expr = F.when(cond, F.lit(alias)) if expr is None else expr.when(cond, F.lit(alias))
    fallback = concat_skip_nulls(real, F.lit(DOCTOR_TITLE))
    return fallback if expr is None else expr.otherwise(fallback)
