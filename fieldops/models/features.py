"""Feature expressions. Each yields a finite number, even for null, invalid or extreme inputs."""

import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    cos,
    dayofyear,
    greatest,
    least,
    lit,
    sin,
)

from fieldops import domain
from fieldops.functions import ColumnOrName, to_column, is_true
from fieldops.functions.dates import DAY_NAMES

_DAYS_PER_YEAR = 365.25
_MAX_EXPERIENCE_YEARS = 25


def flag(condition: ColumnOrName) -> Column:
    return is_true(condition).cast("double")


def one_hot(col_name: str, categories: Sequence[str]) -> list[Column]:
    """One-hot encode a column. Nulls and unknown categories encode as all zeros."""
    column = col(col_name)
    return [column.eqNullSafe(category).cast("double") for category in categories]


def clip_with_null_flag(value: ColumnOrName, low: float, high: float) -> list[Column]:
    """Return the value clipped to ``[low, high]`` and a null indicator."""
    clipped = least(greatest(to_column(value), lit(low)), lit(high))
    return [clipped.cast("double"), flag(to_column(value).isNull())]


def day_features() -> list[Column]:
    """Return the one-hot weekday and a cyclical day-of-year encoding of ``full_date``."""
    angle = coalesce(dayofyear("full_date"), lit(0)) * (2 * math.pi / _DAYS_PER_YEAR)
    return [*one_hot("day_of_week", DAY_NAMES), sin(angle), cos(angle)]


def engineer_features() -> list[Column]:
    return [
        *one_hot("team", domain.TEAMS),
        *clip_with_null_flag("experience_years", 0, _MAX_EXPERIENCE_YEARS),
    ]


def job_features() -> list[Column]:
    """Return the customer, region, engineer and date features of a job."""
    return [
        *one_hot("customer_type", domain.CUSTOMER_TYPES),
        *one_hot("exchange_region", domain.REGIONS),
        flag(col("engineer_region") != col("exchange_region")),
        *engineer_features(),
        *day_features(),
    ]
