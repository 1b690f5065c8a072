"""Forecast daily order volume for staffing.

Most series are too sparse to model individually, so each factor is estimated at the grain where it
varies: weekday effects across all orders, level and seasonality per order type (repairs rise in
winter), and each type's regional shares over a long history.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    datediff,
    inline,
    least,
    lit,
    map_from_entries,
    percentile,
    pmod,
    struct,
    transform_values,
    try_element_at,
    when,
)

from fieldops.functions.measures import Measure
from fieldops.operators.calendar import last_day, inner_join_calendar
from fieldops.operators.joins import aggregate_by_dimension
from fieldops.sources.scratch import materialize
from fieldops.sources.tables import Tables

# Trailing window, in days, used to estimate the current demand level.
LEVEL_DAYS = 42
# Typical month-over-month seasonal change in an order type's demand.
SEASONAL_CHANGE = 0.1
# Half-life of the exponential decay applied to orders when computing regional shares.
SHARE_HALF_LIFE_DAYS = 180
# Cap daily totals at this multiple of the 90th percentile so bulk entries do not skew the level.
OUTLIER_FACTOR = 2

_YEAR_DAYS = 52 * 7
_SERIES_KEY = ["region", "order_type"]


def forecast_daily_orders(
    spark: SparkSession, location: str, horizon: int = 28
) -> DataFrame:
    """Return forecast and actual orders by region and type for the last ``horizon`` calendar days.

    The forecast is trained only on earlier days, so the result also serves as a backtest.
    """
    tables = Tables(spark, location)
    calendar = tables.read("dim_date")
    calendar = calendar.withColumn(
        "ahead", datediff("full_date", last_day(calendar)) + horizon
    )
    orders = tables.read_once(
        "fact_orders", "customer_id", "order_date_id", "order_type"
    )
    daily_orders = materialize(
        aggregate_by_dimension(
            inner_join_calendar(orders, calendar, "order_date_id", "ahead"),
            tables.read("dim_customers"),
            ["customer_id"],
            [*_SERIES_KEY, "ahead"],
            {"orders": Measure(count("*"))},
        )
    )
    days_ahead = col("ahead")
    training_days = _training_days(daily_orders)
    holdout = map_from_entries(
        collect_list(when(days_ahead > 0, struct("ahead", "orders")))
    )
    series = (
        daily_orders.join(broadcast(training_days), "ahead", "left")
        .groupBy(_SERIES_KEY)
        .agg(*_history_sums(horizon), holdout.alias("held_out"))
        .dropna(subset="decayed")
    )
    forecast_days = calendar.filter(days_ahead > 0).select(
        collect_list(struct("full_date", "ahead"))
    )
    weekday_factor = coalesce(
        try_element_at(_weekday_factors(training_days), pmod(days_ahead, 7)), lit(0.0)
    )
    return (
        series.withColumns(
            {"level": _forecast_level(horizon), "coming": forecast_days.scalar()}
        )
        .select("*", inline("coming"))
        .select(
            *_SERIES_KEY,
            "full_date",
            coalesce(try_element_at("held_out", days_ahead), lit(0)).alias(
                "actual_orders"
            ),
            (col("level") * weekday_factor).alias("forecast_orders"),
        )
    )


def _training_days(daily_orders: DataFrame) -> DataFrame:
    """Return each training day's outlier-capped ``total`` and its ``weight`` (capped / raw)."""
    totals = (
        daily_orders.filter(col("ahead") <= 0)
        .groupBy("ahead")
        .agg(F.sum("orders").alias("raw"))
    )
    p90_total = totals.select(percentile("raw", 0.9)).scalar()
    capped = least("raw", p90_total * OUTLIER_FACTOR)
    return totals.select(
        "ahead", capped.alias("total"), (capped / col("raw")).alias("weight")
    )


def _weekday_factors(training_days: DataFrame) -> Column:
    """Return a map from weekday index to that weekday's demand relative to the daily average."""
    weekdays = training_days.groupBy(pmod("ahead", 7).alias("weekday")).agg(
        F.sum("total").alias("total")
    )
    totals = map_from_entries(collect_list(struct("weekday", "total")))
    week_df = weekdays.agg(totals.alias("totals"), F.sum("total").alias("week"))
    return week_df.select(
        transform_values("totals", lambda _, n: n * 7 / col("week"))
    ).scalar()


def _history_sums(horizon: int) -> list[Column]:
    """Return a series' order sums: recent, before and after last year's cutoff, and decayed."""
    days_ahead = col("ahead")
    orders = col("orders") * col("weight")

    def sum_period(end: int, num_days: int) -> Column:
        return F.sum(
            when(days_ahead.between(end - num_days + 1, end), orders).otherwise(0)
        )

    return [
        sum_period(0, LEVEL_DAYS).alias("recent"),
        sum_period(-_YEAR_DAYS, LEVEL_DAYS).alias("before"),
        sum_period(horizon - _YEAR_DAYS, horizon).alias("after"),
        F.sum(orders * F.pow(2.0, days_ahead / SHARE_HALF_LIFE_DAYS)).alias("decayed"),
    ]


def _forecast_level(horizon: int) -> Column:
    """Estimate a series' average daily orders over the forecast horizon.

    The order type's recent level is scaled by the change over the same period last year. That
    ratio is shrunk towards 1 when the counts are small and therefore noisy.
    """
    recent, before, after, decayed = (
        F.sum(name).over(Window.partitionBy("order_type"))
        for name in ("recent", "before", "after", "decayed")
    )
    seasonal_weight = SEASONAL_CHANGE**2 / (SEASONAL_CHANGE**2 + 1 / before + 1 / after)
    shrunk_ratio = F.pow((after / horizon) / (before / LEVEL_DAYS), seasonal_weight)
    seasonal_factor = when((before > 0) & (after > 0), shrunk_ratio).otherwise(1.0)
    return recent / LEVEL_DAYS * seasonal_factor * col("decayed") / decayed
