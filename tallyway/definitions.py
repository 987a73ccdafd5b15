"""Reference SQL definitions of the queries, in the DuckDB dialect.

Each package stores its definitions in its `sql` folder. They favour clarity over speed, reference
the archive tables by name, and provide the expected results for testing the Spark jobs.
"""

import re
from functools import cache
from pathlib import Path

_INCLUDE_PATTERN = re.compile(r"\{\{(\w+)\}\}")


@cache
def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def is_defined(name: str) -> bool:
    return name in _find_sql_files()


def load_definition(name: str) -> str:
    """Return the SQL definition of `name` with all includes expanded."""
    return expand_includes(_find_sql_files()[name].read_text(encoding="utf-8"))


def expand_includes(sql: str) -> str:
    """Replace each `{{name}}` placeholder in `sql` with that definition as a subquery."""
    return _INCLUDE_PATTERN.sub(lambda match: f"(\n{load_definition(match[1])})", sql)
