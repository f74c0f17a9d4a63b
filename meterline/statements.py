"""Load the DuckDB reference queries stored alongside the jobs, which reproduce their results without Spark."""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path

_INCLUDE_PATTERN = re.compile(r"\{\{(\w+)\}\}")


@cache
def statement_files() -> dict[str, Path]:
    """Return the package's ``.sql`` files, keyed by statement name (the file stem)."""
    return {path.stem: path for path in sorted(Path(__file__).parent.rglob("*.sql"))}


def load_statement(name: str) -> str:
    """Load ``<name>.sql``, recursively expanding each ``{{other}}`` include as a subquery."""
    sql = statement_files()[name].read_text(encoding="utf-8")
    return _INCLUDE_PATTERN.sub(lambda match: f"(\n{load_statement(match[1])})", sql)
