"""Reference SQL definitions of job results.

Most jobs have a ``<job>.sql`` file next to their module that defines the expected result in DuckDB
SQL. These queries assume default settings and are not tuned for scale. The tests compare each job
with its reference query. A query can include another with a ``${name}`` placeholder.
"""

from pathlib import Path
from string import Template

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def has_sql_definition(name: str) -> bool:
    """Return whether a SQL definition with this name exists."""
    return name in _SQL_FILES


def load_sql_definition(name: str) -> str:
    """Load the named SQL definition, recursively expanding the definitions it references."""
    template = Template(_SQL_FILES[name].read_text(encoding="utf-8"))
    return template.substitute(
        {ref: load_sql_definition(ref) for ref in template.get_identifiers()}
    )
