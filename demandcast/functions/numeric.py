"""Numeric guards for quantities."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from demandcast.config import QTY


def is_positive_qty(c=QTY) -> Column:
    """Quantity carries demand: greater than zero and not NaN (Spark orders NaN above
    every number, so ``NaN > 0`` alone would be true)."""
    c = F.col(c) if isinstance(c, str) else c
    return (c > 0) & ~F.isnan(c)


def valid_number(c) -> Column:
    """Not null, not NaN and finite."""
    c = F.col(c) if isinstance(c, str) else c
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))


def pct_change(x: Column, y: Column, defined: Column) -> Column:
    """Relative change x / y - 1 with fixed values for a zero base: 1.0 when y is 0 and x
    is not, 0.0 when both are 0 or when the base week does not exist (``defined`` false)."""
    return (
        F.when(~defined, F.lit(0.0))
        .when(y != 0, x / y - 1.0)
        .when(x != 0, F.lit(1.0))
        .otherwise(F.lit(0.0))
    )
