"""Reference DuckDB SQL that defines the expected result of each exact query.

The statements live in the `sql` folder next to each package's queries. They favour simplicity
over scalability so that they provide an independent check on the Spark plans. A statement may
include another as `${name}`.
"""

from functools import cache
from pathlib import Path
from string import Template


@cache
def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.glob("**/sql/*.sql")}


def names() -> set[str]:
    """Return the names of all reference SQL statements."""
    return set(_find_sql_files())


def load_sql(name: str) -> str:
    """Load `<name>.sql` and recursively expand its includes."""
    template = Template(_find_sql_files()[name].read_text(encoding="utf-8"))
    return template.safe_substitute(
        {include: f"({load_sql(include)})" for include in template.get_identifiers()}
    )
