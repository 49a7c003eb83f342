"""Reference SQL that defines the expected output of each exact query.

The files live in the ``sql`` directory next to each query's code. They target DuckDB, read from
views named after the tables, assume the default report date and are not optimized for scale. Tests
validate the Spark code against them. ``{{name}}`` expands to another definition as a subquery.
"""

import re
from pathlib import Path


def load_sql_definition(name: str) -> str:
    """Load the named SQL definition, expanding references into one self-contained statement."""
    (path,) = Path(__file__).parent.glob(f"*/sql/{name}.sql")
    template = path.read_text(encoding="utf-8")
    return re.sub(
        r"\{\{(\w+)\}\}", lambda match: f"(\n{load_sql_definition(match[1])})", template
    )
