"""Overflow-safe arithmetic for logs that may contain extreme values."""

from pyspark.sql import Column
from pyspark.sql import functions as F

WIDE_INTEGER_TYPE = "decimal(38,0)"


def wide_sum(value: Column) -> Column:
    """Sum integers exactly, even if the result exceeds 64 bits."""
    return F.sum(value.cast(WIDE_INTEGER_TYPE))


def ratio(numerator: Column, denominator: Column) -> Column:
    """Return the unrounded quotient, or null if the denominator is zero or null."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def partial_mean_aggs(column: str) -> tuple[Column, Column]:
    """Return the aggregates ``<column>_sum`` and ``<column>_count``, additive unlike a mean."""
    return (
        F.sum(F.col(column).cast("double")).alias(f"{column}_sum"),
        F.count(column).alias(f"{column}_count"),
    )


def merge_partial_means(column: str) -> Column:
    """Merge the sums and counts from ``partial_mean_aggs`` into the overall mean."""
    return ratio(F.sum(f"{column}_sum"), F.sum(f"{column}_count"))


def power_of_two_floor(value: Column) -> Column:
    """Round a positive ``value`` down to a power of two; 0 maps to 0."""
    exponent = F.length(F.bin(value)) - 1
    power = F.call_function("shiftleft", F.lit(1).cast("long"), exponent)
    return F.when(value == 0, 0).otherwise(power)
