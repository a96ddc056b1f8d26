"""Load the reference SQL implementations of the queries.

Each ``NAME.sql`` file is stored next to the code for query ``NAME`` and targets DuckDB, with the
input tables as views. The statements favour clarity over scalability, which makes them an
independent check of the Spark jobs. A ``{{other}}`` placeholder includes the contents of ``other.sql``.
"""

import re
from functools import cache
from pathlib import Path

_INCLUDE = re.compile(r"\{\{(\w+)\}\}")


@cache
def _sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def has_sql(name: str) -> bool:
    """Check whether query ``name`` has a reference SQL file."""
    return name in _sql_files()


def load_sql(name: str) -> str:
    """Load the SQL statement ``name``, recursively expanding its includes."""
    sql = _sql_files()[name].read_text(encoding="utf-8")
    return _INCLUDE.sub(lambda match: load_sql(match.group(1)), sql)
