"""Reference SQL for validating query results with DuckDB.

Each file in ``sql/`` defines one expected result, favouring clarity over performance, using views
named after the tables. A ``$name`` placeholder expands to another file's query.
"""

from importlib.resources import files
from string import Template

_SQL_DIR = files(__package__) / "sql"


def has_spec(name: str) -> bool:
    """Return whether the query has a SQL spec. Approximate queries and ML models have none."""
    return (_SQL_DIR / f"{name}.sql").is_file()


def load_spec_sql(name: str) -> str:
    """Load the named SQL spec, recursively inlining its dependencies as subqueries."""
    template = Template((_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8"))
    return template.substitute(
        {dep: f"({load_spec_sql(dep)})" for dep in template.get_identifiers()}
    )
