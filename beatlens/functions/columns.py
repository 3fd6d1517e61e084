"""General helpers for building column expressions."""

import re
from collections.abc import Collection, Iterable, Mapping
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnLike = Column | str


def as_column(value: ColumnLike) -> Column:
    """Convert a column name to a Column, returning an existing Column unchanged."""
    return F.col(value) if isinstance(value, str) else value


def quote_names(names: Iterable[str]) -> list[str]:
    """Quote names for ``selectExpr``, which builds wide projections much faster than ``select``."""
    return ["`" + name.replace("`", "``") + "`" for name in names]


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each expression to its key."""
    return [column.alias(name) for name, column in columns.items()]


def first_match(cases: Iterable[tuple[Column, Any]], otherwise: Any = None) -> Column:
    """Build a CASE WHEN expression that returns the value for the first true condition."""
    expr = None
    for condition, value in cases:
        expr = F.when(condition, value) if expr is None else expr.when(condition, value)
    return F.lit(otherwise) if expr is None else expr.otherwise(otherwise)


def is_one_of(column: str, labels: Collection[str]) -> Column:
    """Like ``isin`` for long label lists, using one JVM call and one loop in generated code."""
    return F.expr(f"array_contains({_sql_string_array(labels)}, `{column}`)")


def map_labels(column: str, labels: Mapping[str, str]) -> Column:
    """Map column values to new labels, returning null for unmapped values."""
    lookup = f"map_from_arrays({_sql_string_array(labels)}, {_sql_string_array(labels.values())})"
    return F.expr(f"{lookup}[`{column}`]")


def is_true(condition: ColumnLike) -> Column:
    """Return the condition with null treated as false."""
    return F.coalesce(condition, F.lit(False))


def is_finite(value: ColumnLike) -> Column:
    """Return false for null, NaN and infinite values, and true otherwise."""
    return is_true(F.abs(value) < float("inf"))


def evaluate_once(**columns: Column) -> Column:
    """Project expensive columns so that downstream filters do not recompute them.

    Catalyst pushes a filter below a projection by inlining the projected expression. Wrapping the
    columns in a single-row generator blocks that predicate pushdown.
    """
    return F.inline(F.array(F.struct(*alias_columns(columns))))


def _sql_string_array(texts: Iterable[str]) -> str:
    """Build a Spark SQL array literal, escaping quotes, backslashes and ``${...}`` substitution."""
    escaped = (
        re.sub(r"['\\$]", lambda match: f"\\u{ord(match[0]):04x}", text)
        for text in texts
    )
    return (
        "cast(array("
        + ", ".join(f"'{text}'" for text in escaped)
        + ") AS array<string>)"
    )
