"""Reference SQL definitions of the named queries.

The ``sql`` directory next to each query's module defines its expected result in DuckDB SQL,
written for clarity rather than scale. Tests compare each Spark job against its definition.
"""

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}
_INCLUDE_PATTERN = re.compile(r"\{\{(\w+)\}\}")


def has_definition(name: str) -> bool:
    return name in _SQL_FILES


def load_definition(name: str) -> str:
    """Load ``NAME.sql``, recursively replacing each ``{{other}}`` with the SQL of that name."""
    sql = _SQL_FILES[name].read_text(encoding="utf-8").rstrip()
    return _INCLUDE_PATTERN.sub(lambda match: f"\n{load_definition(match[1])}\n", sql)
