"""Relative change expressions. A null operand or a zero base returns null instead of raising."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def relative_change(value: Column, base: Column) -> Column:
    """Return the fractional change from ``base`` to ``value``, such as a price return."""
    return F.try_divide(value - base, base)


def growth(value: Column, base: Column) -> Column:
    """Return the change relative to ``abs(base)``, so that a narrowing loss counts as growth."""
    return F.try_divide(value - base, F.abs(base))


def clamp(value: Column, low: float, high: float) -> Column:
    """Clamp a value to ``[low, high]``, preserving nulls."""
    return F.when(value < low, low).when(value > high, high).otherwise(value)
