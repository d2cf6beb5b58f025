"""Loader for the DuckDB reference SQL stored alongside the queries."""

from functools import cache
from pathlib import Path
from string import Template


@cache
def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.glob("*/*.sql")}


def has_statement(name: str) -> bool:
    """Return whether `<name>.sql` exists."""
    return name in _find_sql_files()


def load_statement(name: str) -> str:
    """Load the named statement, expanded so that it depends only on views of the input tables."""
    return expand_subqueries(_find_sql_files()[name].read_text(encoding="utf-8"))


def expand_subqueries(sql: str) -> str:
    """Replace each `$name` placeholder with the named statement as a subquery."""
    template = Template(sql)
    return template.safe_substitute(
        {name: f"(\n{load_statement(name)})" for name in template.get_identifiers()}
    )
