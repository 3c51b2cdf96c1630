"""Deterministic pseudorandom values.

`rand(seed)` changes with partitioning and on task retries. These functions hash key columns
instead, so the same keys always produce the same value.
"""

from pyspark.sql import Column
from pyspark.sql.functions import lit, pmod, xxhash64

from tillworks.functions.columns import ColumnOrName

_FRACTION_STEPS = 2**53


def uniform_integer(low: int, high: int | Column, *seed_cols: ColumnOrName) -> Column:
    """Return a uniformly distributed integer in [`low`, `high`], seeded by `seed_cols`."""
    return pmod(xxhash64(*seed_cols), lit(high) - low + 1) + low


def uniform_fraction(*seed_cols: ColumnOrName) -> Column:
    """Return a uniformly distributed double in [0, 1), seeded by `seed_cols`."""
    return uniform_integer(0, _FRACTION_STEPS - 1, *seed_cols) / _FRACTION_STEPS
