"""Column expression helpers shared by the other function modules."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    return F.col(column) if isinstance(column, str) else column


def is_finite(value: ColumnOrName) -> Column:
    """Return false for infinities and NaN (which Spark orders above infinity), and null for null input."""
    return F.abs(value) < float("inf")


def finite_or_null(value: ColumnOrName) -> Column:
    return F.when(is_finite(value), as_column(value))


def is_binary_label(label: ColumnOrName) -> Column:
    """Return true for 0 and 1. Any other label means the outcome is unknown."""
    return as_column(label).isin(0, 1)


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once per row even if ``func`` references it inside a lambda."""
    return F.transform(F.array(value), lambda x: func(x))[0]
