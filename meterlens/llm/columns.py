"""Names for columns that an operator needs for a while beside those of its input."""

from __future__ import annotations

from pyspark.sql import DataFrame


def unused(table: DataFrame, name: str) -> str:
    """``name``, with underscores before it if the table has such a column (in any case)."""
    taken = {column.lower() for column in table.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name
