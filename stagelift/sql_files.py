"""Reference SQL for validating the named queries against another engine.

Each package's ``sql`` directory holds DuckDB statements that query views named after the tables.
A ``{{name}}`` placeholder includes the statement in ``name.sql`` as a subquery.
"""

import re
from pathlib import Path

_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}
_INCLUDE = re.compile(r"\{\{(\w+)\}\}")


def has_sql(name: str) -> bool:
    return name in _FILES


def load_sql(name: str) -> str:
    """Load ``name.sql`` and recursively expand its includes."""
    return expand_sql(_FILES[name].read_text(encoding="utf-8"))


def expand_sql(template: str) -> str:
    """Replace each ``{{name}}`` in ``template`` with that file's statement as a subquery."""
    return _INCLUDE.sub(lambda match: f"(\n{load_sql(match[1])})", template)
