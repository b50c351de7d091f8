"""Load the reference SQL queries stored alongside the jobs.

Each ``.sql`` file defines a result as simply as possible, in DuckDB's dialect, over views named after
the feeds. Tests validate the Spark jobs against them. ``$name`` expands to the query in ``name.sql``.
"""

from pathlib import Path
from string import Template

_PACKAGE_DIR = Path(__file__).parent


def load_query(name: str) -> str:
    """Load the query ``name`` with all subquery placeholders expanded."""
    (path,) = _PACKAGE_DIR.rglob(f"{name}.sql")
    return expand_subqueries(path.read_text(encoding="utf-8"))


def list_query_names() -> list[str]:
    return sorted(path.stem for path in _PACKAGE_DIR.rglob("*.sql"))


def expand_subqueries(statement: str) -> str:
    """Replace each ``$name`` with its definition as a subquery."""
    template = Template(statement)
    return template.substitute(
        {name: f"(\n{load_query(name)})" for name in template.get_identifiers()}
    )
