"""Exact monetary arithmetic.

Prices have cent precision but are stored as doubles. Floating-point sums depend on row order, so
all arithmetic uses 64-bit integer cents and converts back to euros at the end.
"""

from pyspark.sql import Column
from pyspark.sql.functions import col, concat, format_number, lit, rint, when

from tillworks.functions.columns import (
    ColumnOrName,
    as_column,
    sum_or_zero,
    integer_divide,
)


def to_cents(euros: ColumnOrName) -> Column:
    """Convert euros to integer cents."""
    return rint(as_column(euros) * 100).cast("long")


def to_euros(cents: ColumnOrName) -> Column:
    """Convert cents to euros, as the nearest double."""
    return as_column(cents) / 100


def line_cents() -> Column:
    """Return a ticket line's price times quantity in cents, or null if either is null."""
    return to_cents("precio_unitario") * col("cantidad")


def revenue_cents() -> Column:
    """Sum ticket line revenue in cents, returning 0 if no line has an amount."""
    return sum_or_zero(line_cents())


def widen_integer(column: ColumnOrName) -> Column:
    """Cast an integer to decimal(38,0) to avoid overflow in multiplication."""
    return as_column(column).cast("decimal(38,0)")


def divide_half_up(dividend: ColumnOrName, count: ColumnOrName) -> Column:
    """Round `dividend / count` to an integer, ties away from zero; null unless `count` > 0."""
    dividend = widen_integer(dividend)
    count = widen_integer(count)
    rounding_offset = when(dividend < 0, -count).otherwise(count)
    return when(count > 0, integer_divide(dividend * 2 + rounding_offset, count * 2))


def euro_text(cents: ColumnOrName) -> Column:
    """Format cents for display, e.g. '1,234.50 €', regardless of locale."""
    exact_euros = as_column(cents).cast("decimal(20,0)") / 100
    return concat(format_number(exact_euros, 2), lit(" €"))
