"""Plain SQL statements kept beside the jobs they describe.

Some jobs ship a standalone SQL statement (DuckDB dialect, tables as views under their own
names) that states the same result in a second, independent way; the test suite runs both and
compares them. `load_sql(name)` finds `<name>.sql` in any domain folder under `plans/` or in
`streaming/`.
"""

from __future__ import annotations

from functools import cache
from pathlib import Path

_ROOT = Path(__file__).parent
_STREAMING = _ROOT.parent / "streaming"


@cache
def sql_index() -> dict[str, Path]:
    files = [*sorted(_ROOT.glob("*/*.sql")), *sorted(_STREAMING.glob("*.sql"))]
    return {p.stem: p for p in files}


def load_sql(name: str) -> str:
    return sql_index()[name].read_text(encoding="utf-8")


def all_sql() -> dict[str, str]:
    return {name: path.read_text(encoding="utf-8") for name, path in sql_index().items()}
