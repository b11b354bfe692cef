"""Reference DuckDB statements that define each query's expected result independently of the Spark code.

Each is stored in the ``sql`` folder of its query's package. ``${name}`` expands to the statement with that name.
"""

from pathlib import Path
from string import Template

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def has_statement(name: str) -> bool:
    """Return whether a statement with this name exists."""
    return name in _SQL_FILES


def load_statement(name: str) -> str:
    """Load a statement and recursively expand its placeholders. It expects views named after the input tables."""
    template = Template(_SQL_FILES[name].read_text(encoding="utf-8"))
    return template.substitute(
        {
            identifier: load_statement(identifier)
            for identifier in template.get_identifiers()
        }
    )
