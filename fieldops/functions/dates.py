"""Date keys (yyyymmdd integers) and calendar attributes, independent of time zone and locale."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    date_add,
    datediff,
    dayofmonth,
    get,
    greatest,
    least,
    lit,
    make_date,
    quarter,
    try_make_timestamp_ntz,
    weekday,
    when,
)

from fieldops.functions import ColumnOrName, to_column, integer_divide

MONTH_NAMES = (
    "January",
    "February",
    "March",
    "April",
    "May",
    "June",
    "July",
    "August",
    "September",
    "October",
    "November",
    "December",
)
DAY_NAMES = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)


def date_key(day: ColumnOrName) -> Column:
    """Convert a date to a yyyymmdd integer key."""
    return F.year(day).cast("bigint") * 10_000 + F.month(day) * 100 + dayofmonth(day)


def date_from_key(key: ColumnOrName) -> Column:
    """Convert a date key to a date, or null if the key is invalid (e.g. 0 or 20240230)."""
    key = when(to_column(key).between(1_01_01, 9999_12_31), to_column(key))
    year, month, day = (part.cast("int") for part in _split_date_key(key))
    zero = lit(0)
    return try_make_timestamp_ntz(year, month, day, zero, zero, zero).cast("date")


def first_date_on_or_after(key: ColumnOrName) -> Column:
    """Return the first date whose key is >= ``key`` (1 March for 20240230), or null after 9999."""
    key = when(to_column(key) <= 9999_12_31, greatest(key, lit(1_01_01)))
    year, month, day = (part.cast("int") for part in _split_date_key(key))
    month_offset = least(greatest(month, lit(1)), lit(13)) - 1
    month_start = add_months(make_date(year, lit(1), lit(1)), month_offset)
    day_offset = when(month.between(1, 12), greatest(day, lit(1)) - 1).otherwise(0)
    return least(date_add(month_start, day_offset), add_months(month_start, 1))


def _split_date_key(key: Column) -> tuple[Column, Column, Column]:
    return integer_divide(key, 10_000), integer_divide(key, 100) % 100, key % 100


def add_days(day: ColumnOrName, days: ColumnOrName) -> Column:
    """Add a signed number of days to a date. Return null outside the years 1 to 9999."""
    bounds = (
        days_between(day, lit(end.isoformat()).cast("date"))
        for end in (date.min, date.max)
    )
    return date_add(
        day, when(to_column(days).between(*bounds), to_column(days)).cast("int")
    )


def days_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the number of days from ``start`` to ``end``, negative if ``end`` is earlier."""
    return datediff(end, start).cast("bigint")


def calendar_attributes(day: ColumnOrName) -> dict[str, Column]:
    """Return the nine date dimension columns for a date or timestamp, in schema order."""
    day = to_column(day).cast("date")
    return {
        "date_id": date_key(day),
        "full_date": day,
        "day": dayofmonth(day).cast("bigint"),
        "month": F.month(day).cast("bigint"),
        "month_name": get(lit(list(MONTH_NAMES)), F.month(day) - 1),
        "quarter": quarter(day).cast("bigint"),
        "year": F.year(day).cast("bigint"),
        "day_of_week": get(lit(list(DAY_NAMES)), weekday(day)),
        "is_weekend": weekday(day) >= DAY_NAMES.index("Saturday"),
    }
