"""DuckDB reference queries that define each job's expected output.

A job that can be expressed in SQL has a ``<job name>.sql`` file next to its module. The queries
favor readability over performance and are only run by tests.
"""

import inspect
from collections.abc import Callable
from pathlib import Path

_SHARED_RELATIONS_PATH = Path(__file__).with_name("shared_relations.sql")


def expected_sql(job: Callable) -> str | None:
    """Return the job's self-contained reference query over views named after the tables, or None if it has none."""
    sql_path = Path(inspect.getfile(job)).with_name(f"{job.__name__}.sql")
    if not sql_path.exists():
        return None
    return f"{_SHARED_RELATIONS_PATH.read_text()}\nSELECT * FROM (\n{sql_path.read_text()})"
