"""Rates and means whose rounding is deterministic regardless of partitioning."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, nullif, rint, try_divide, when

from fieldops.functions import ColumnOrName, to_column


@dataclass(frozen=True)
class Measure:
    """A partial aggregate expression and the function that merges its partial results."""

    aggregate: Column
    merge: Callable[[str], Column] = F.sum


def total(count: ColumnOrName) -> Column:
    """Sum a count column, returning zero for empty or all-null input."""
    return coalesce(F.sum(count), lit(0))


def exact_sum(value: ColumnOrName) -> Column:
    """Sum an integer column as a decimal so that extreme values do not overflow."""
    return F.sum(to_column(value).cast("decimal(19, 0)"))


def percentage(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return ``numerator / denominator * 100`` to two decimal places, or null for a zero divisor.

    Division is done first, in doubles, to match all published figures: 23 of 160 is 14.37.
    """
    return F.round(try_divide(numerator, denominator) * 100, 2)


def to_scaled_integer(value: ColumnOrName, places: int) -> Column:
    """Convert a value to a fixed-point integer scaled by ``10**places``."""
    return rint(to_column(value) * 10**places).cast("bigint")


def mean_from_scaled_sum(
    scaled_sum: ColumnOrName, count: ColumnOrName, places: int
) -> Column:
    """Compute the mean of ``count`` values from their scaled sum, rounded half away from zero.

    Means of one-decimal values often fall exactly on a rounding tie, where a floating-point sum
    can round either way depending on summation order. Integer arithmetic is deterministic.
    """
    scaled_sum = to_column(scaled_sum).cast("decimal(36, 0)")
    count = nullif(to_column(count), lit(0))
    doubled = scaled_sum * 2 + when(scaled_sum < 0, -count).otherwise(count)
    rounded = (doubled - doubled % (count * 2)) / (count * 2)
    return rounded.cast("double") / 10**places


def exact_mean(value: ColumnOrName, places: int) -> Column:
    """Average a column with ``places`` decimal places, rounding the result to the same scale."""
    return mean_from_scaled_sum(
        F.sum(to_scaled_integer(value, places)), F.count(value), places
    )
