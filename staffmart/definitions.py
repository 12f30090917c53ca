"""Reference SQL definitions of query results.

Each package's ``sql`` directory contains simple DuckDB statements that define the expected output
of its queries. Jobs never run them; tests compare the Spark results against them. A statement can
include another with a ``${package.name}`` placeholder.
"""

import re
from importlib.resources import files

_EMBEDDED = re.compile(r"\$\{(\w+\.\w+)\}")


def get_definition(name: str) -> str:
    """Return the expanded SQL for ``package.name``, such as ``reports.payroll_rollup``."""
    package, stem = name.split(".")
    return expand_definitions(
        (files("staffmart") / package / "sql" / f"{stem}.sql").read_text("utf-8")
    )


def expand_definitions(statement: str) -> str:
    """Recursively replace ``${package.name}`` placeholders with their SQL definitions."""
    return _EMBEDDED.sub(lambda match: get_definition(match.group(1)), statement)
