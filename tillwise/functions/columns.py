"""Small helpers for building column expressions."""

from collections.abc import Mapping
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    return F.col(column) if isinstance(column, str) else column


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each expression with its key in the mapping."""
    return [column.alias(name) for name, column in columns.items()]


def first_match(rules: Mapping[Any, Column], default: Any = None) -> Column:
    """Return the key of the first true condition, or `default` if none match. Null conditions count as false."""
    case_expr = None
    for value, condition in rules.items():
        case_expr = (
            F.when(condition, value)
            if case_expr is None
            else case_expr.when(condition, value)
        )
    return F.lit(default) if case_expr is None else case_expr.otherwise(default)


def all_matches(rules: Mapping[str, Column]) -> Column:
    """Return an array of the keys whose conditions are true."""
    return F.array_compact(
        F.array(*[F.when(condition, name) for name, condition in rules.items()])
    )
