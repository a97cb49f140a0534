"""Ready-made queries. Each is a function of a session and a folder of input tables.

A query that stands for a writing job runs it against a sandbox warehouse, so the input folder is
never changed. Beside most queries lies a DuckDB ``.sql`` file of the same name, which states the result
in the plainest way and which the tests compare the query with.
"""

import re
from pathlib import Path

_INCLUDE = re.compile(r"\{\{(\w+)\}\}")


def load_sql_definition(name: str) -> str:
    """The SQL that defines a query's result, with each ``{{other}}`` replaced by that file as a subquery."""
    (file,) = Path(__file__).parent.glob(f"*/{name}.sql")
    return _INCLUDE.sub(
        lambda included: f"(\n{load_sql_definition(included[1])})",
        file.read_text(encoding="utf-8"),
    )
