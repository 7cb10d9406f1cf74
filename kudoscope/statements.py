"""Reference SQL that defines the expected result of each query.

Each `.sql` file in this package defines one result in DuckDB's dialect and sits next to its Spark
implementation. The SQL is written for clarity rather than scale, and the tests compare the two.
A `${name}` placeholder expands to the statement in `name.sql`.
"""

from pathlib import Path
from string import Template

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def load_statement(name: str) -> str:
    """Load the statement in `name.sql`, recursively expanding its placeholders."""
    template = Template(_SQL_FILES[name].read_text(encoding="utf-8"))
    substitutions = {key: load_statement(key) for key in template.get_identifiers()}
    return template.safe_substitute(substitutions)
