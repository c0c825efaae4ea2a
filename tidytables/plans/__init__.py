"""Jobs: each reads landed tables from a folder and returns (or stores) a table.

Beside the jobs lie ``.sql`` files: DuckDB statements over the landed tables
(as views named after them) that state what a job returns, used to test the
jobs against an independent engine.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """The text of ``<name>.sql`` beside the jobs."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
