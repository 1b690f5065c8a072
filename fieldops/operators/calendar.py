"""Build the date dimension and join facts to it."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    date_add,
    explode,
    lit,
    map_from_entries,
    struct,
    try_element_at,
)

from fieldops.functions.dates import calendar_attributes
from fieldops.operators.joins import fits_broadcast


def build_calendar(spark: SparkSession, start_date: date, end_date: date) -> DataFrame:
    """Build one date dimension row per day from ``start_date`` to ``end_date``, inclusive."""
    offsets = spark.range(0, max((end_date - start_date).days + 1, 0), numPartitions=1)
    day = date_add(lit(start_date.isoformat()).cast("date"), col("id").cast("int"))
    return offsets.withColumns(calendar_attributes(day)).drop("id")


def with_calendar(
    df: DataFrame, calendar: DataFrame, key: str, *attributes: str, how: str = "left"
) -> DataFrame:
    """Join calendar attributes on the date key. By default, unmatched rows get nulls."""
    date_dim = calendar.select(col("date_id").alias(key), *attributes)
    return df.join(
        broadcast(date_dim) if fits_broadcast(date_dim) else date_dim, key, how
    )


def inner_join_calendar(
    df: DataFrame, calendar: DataFrame, key: str, *attributes: str
) -> DataFrame:
    """Keep the rows whose date key is in the calendar and add the requested attributes."""
    return with_calendar(
        df, calendar, key, *attributes, how="inner" if attributes else "semi"
    )


def first_day(calendar: DataFrame) -> Column:
    return calendar.select(F.min("full_date")).scalar()


def last_day(calendar: DataFrame) -> Column:
    return calendar.select(F.max("full_date")).scalar()


def fill_missing_days(
    df: DataFrame, group_cols: Sequence[str], calendar: DataFrame
) -> DataFrame:
    """Fill the gaps in daily series, so that each has a row for every day of the calendar.

    ``df`` has one row per series and ``full_date``; its other columns are counts, which are
    zero-filled in the new rows. Each series is collected into a map bounded by the calendar size.
    """
    count_cols = [name for name in df.columns if name not in (*group_cols, "full_date")]
    counts_by_day = map_from_entries(
        collect_list(struct("full_date", struct(*count_cols)))
    )
    return (
        df.groupBy(*group_cols)
        .agg(counts_by_day.alias("by_day"))
        .withColumn("days", calendar.select(collect_list("full_date")).scalar())
        .withColumn("full_date", explode("days"))
        .withColumn("that_day", try_element_at("by_day", "full_date"))
        .select(*group_cols, "full_date", "that_day.*")
        .fillna(0, count_cols)
    )
