"""Brute-force reference implementations of the corpus queries in DuckDB SQL.

The statements refer to the corpus tables by name and require unique, non-null ids. They omit any
output columns that come from a fitted model.
"""

from pathlib import Path


def load_sql(name: str) -> str:
    """Read the SQL statement from ``<name>.sql``."""
    return (Path(__file__).parent / f"{name}.sql").read_text()
