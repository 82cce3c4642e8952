"""SQL identifier quoting and literal formatting for expressions generated from a fitted model."""

from collections.abc import Iterable
from numbers import Integral

from pyspark.sql import Column
from pyspark.sql.functions import col

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    """Convert a column name to a Column. A Column is returned unchanged."""
    return col(column) if isinstance(column, str) else column


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def literal(value: str | float | None) -> str:
    """Format a string, integer, finite double or None as a SQL literal."""
    if value is None:
        return "NULL"
    if isinstance(value, str):
        # Escape `${...}` to prevent Spark's variable substitution.
        return (
            "'"
            + value.replace("\\", "\\\\").replace("'", "''").replace("${", "\\u0024{")
            + "'"
        )
    return str(value) if isinstance(value, Integral) else f"{float(value)!r}D"


def array_literal(values: Iterable, element_type: str) -> str:
    """Format values as a SQL array of the given element type."""
    return f"CAST(array({', '.join(map(literal, values))}) AS array<{element_type}>)"
