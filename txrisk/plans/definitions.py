"""Load the reference SQL definitions stored alongside the queries.

Each definition is a straightforward, unoptimized implementation that the tests compare the query
against. A `{{name}}` placeholder expands to another definition as a subquery.
"""

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/*.sql")}


def exists(name: str) -> bool:
    return name in _SQL_FILES


def sql(name: str) -> str:
    """Return the named definition, expanded into one statement over the data directory's tables."""
    template = _SQL_FILES[name].read_text(encoding="utf-8")
    return re.sub(r"\{\{(\w+)\}\}", lambda match: f"(\n{sql(match[1])})", template)
