"""Helpers for building column expressions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    col,
    count_distinct,
    count_if,
    isnull,
    lit,
    transform,
)

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    """Convert a column name to a Column, returning an existing Column unchanged."""
    return col(column) if isinstance(column, str) else column


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once even if `func` uses it per array element."""
    return transform(array(value), lambda x: func(x))[0]


def sum_or_zero(column: ColumnOrName) -> Column:
    """Sum a column, returning 0 instead of null for empty or all-null input."""
    return coalesce(F.sum(column), lit(0))


def count_distinct_with_null(column: ColumnOrName) -> Column:
    """Return the exact distinct count, treating null as a distinct value."""
    has_null = count_if(isnull(column)) > 0
    return count_distinct(column) + has_null.cast("long")


def integer_divide(dividend: ColumnOrName, divisor: Column | int) -> Column:
    """Divide and truncate towards zero without converting to floating point."""
    return call_function("div", as_column(dividend), lit(divisor))
