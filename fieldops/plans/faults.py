"""Fault ticket analyses: volumes by location and resolution times."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count_distinct,
    count_if,
    covar_pop,
    greatest,
    lit,
    min_by,
    posexplode,
    regr_intercept,
    regr_slope,
    sqrt,
    stddev_pop,
    struct,
    try_divide,
    when,
)

from fieldops.functions.dates import date_key, days_between, first_date_on_or_after
from fieldops.functions.measures import Measure, to_scaled_integer, total
from fieldops.operators.calendar import (
    fill_missing_days,
    first_day,
    inner_join_calendar,
)
from fieldops.operators.joins import aggregate_by_dimension, look_up
from fieldops.operators.sequences import running_total
from fieldops.sources.tables import Tables


def exchange_health(spark: SparkSession, location: str) -> DataFrame:
    """Return faults per customer, repeat faults, resolution time and SLA breaches by exchange."""
    tables = Tables(spark, location)
    key_cols = ("exchange_id", "customer_id")
    tickets = tables.read_once(
        "fact_fault_tickets",
        *key_cols,
        "fault_type",
        "resolution_time_hours",
        "repeat_fault",
    )
    orders = tables.read_once("fact_orders", *key_cols, "sla_breached")
    totals = (
        tickets.unionByName(orders, allowMissingColumns=True)
        .groupBy("exchange_id")
        .agg(
            count_distinct("customer_id").alias("customers_served"),
            F.count("ticket_id").alias("total_faults"),
            count_if("repeat_fault").alias("repeat_faults"),
            count_if("sla_breached").alias("sla_breaches"),
            (avg(to_scaled_integer("resolution_time_hours", 1)) / 10).alias(
                "avg_resolution_hours"
            ),
        )
    )
    by_faults_desc = struct(-col("faults"), "fault_type")
    top_fault_types = (
        tickets.groupBy("exchange_id", "fault_type")
        .agg(F.count("fault_type").alias("faults"))
        .groupBy("exchange_id")
        .agg(min_by("fault_type", by_faults_desc).alias("top_fault_type"))
    )
    count_cols = ["customers_served", "total_faults", "repeat_faults", "sla_breaches"]
    return (
        tables.read("dim_exchanges", "exchange_id")
        .join(totals, "exchange_id", "left")
        .join(top_fault_types, "exchange_id", "left")
        .fillna(0, count_cols)
        .select(
            "exchange_id",
            *count_cols,
            try_divide("total_faults", "customers_served").alias("faults_per_customer"),
            "avg_resolution_hours",
            "top_fault_type",
        )
    )


def open_ticket_backlog(spark: SparkSession, location: str) -> DataFrame:
    """Return daily opened and closed ticket counts and end-of-day backlog by exchange region.

    Date keys are compared numerically. A ticket closes on the first calendar date on or after
    its resolved date key, and never before its reported date.
    """
    tables = Tables(spark, location)
    calendar = tables.read("dim_date")
    tickets = tables.read_once(
        "fact_fault_tickets", "exchange_id", "reported_date_id", "resolved_date_id"
    )
    reported = col("reported_date_id")
    resolved = col("resolved_date_id")
    date_keys = array(
        reported, when(resolved.isNotNull(), greatest(reported, resolved))
    )
    events = (
        inner_join_calendar(tickets, calendar, "reported_date_id")
        .select("exchange_id", posexplode(date_keys).alias("closes", "key"))
        .withColumn("key", date_key(first_date_on_or_after("key")))
    )
    events = inner_join_calendar(events, calendar, "key", "full_date")
    measures = {
        "opened_tickets": Measure(count_if(col("closes") == 0)),
        "closed_tickets": Measure(count_if(col("closes") == 1)),
    }
    daily_counts = aggregate_by_dimension(
        events,
        tables.read("dim_exchanges"),
        ["exchange_id"],
        ["region", "full_date"],
        measures,
    )
    net_change = col("opened_tickets") - col("closed_tickets")
    return fill_missing_days(daily_counts, ["region"], calendar).select(
        "region",
        date_key("full_date").alias("date_id"),
        *measures,
        running_total(net_change, ["region"], ["full_date"]).alias("open_tickets"),
    )


def resolution_percentiles(spark: SparkSession, location: str) -> DataFrame:
    """Compute exact nearest-rank percentiles of resolution time by team and fault type.

    Hours have one decimal place and lie between -10,000 and 10,000, so each group is aggregated
    into a histogram of at most 200,001 rows before sorting.
    """
    tables = Tables(spark, location)
    hours_col = "resolution_time_hours"
    group_cols = ["team", "fault_type"]
    tickets = tables.read_once(
        "fact_fault_tickets", "engineer_id", "fault_type", hours_col
    )
    histogram = aggregate_by_dimension(
        tickets.filter(col(hours_col).isNotNull()),
        tables.read("dim_engineers"),
        ["engineer_id"],
        [*group_cols, hours_col],
        {"tickets": Measure(F.count("*"))},
    ).withColumns(
        {
            "so_far": running_total("tickets", group_cols, [hours_col]),
            "in_group": F.sum("tickets").over(Window.partitionBy(group_cols)),
        }
    )

    def compute_percentile(percent: int) -> Column:
        rank_reached = col("so_far") * 100 >= col("in_group") * percent
        return F.min(when(rank_reached, col(hours_col))).alias(f"p{percent}_hours")

    return histogram.groupBy(group_cols).agg(
        total("tickets").alias("resolved_tickets"),
        *map(compute_percentile, (50, 90, 99)),
        F.max(hours_col).alias("max_hours"),
    )


def _squared(count: Column) -> Column:
    decimal_count = count.cast("decimal(16, 0)")
    return decimal_count * decimal_count


def exchange_fault_spikes(
    spark: SparkSession,
    location: str,
    baseline_days: int = 28,
    deviations: int = 3,
    min_tickets: int = 3,
) -> DataFrame:
    """Detect spikes in each exchange's daily fault count against a trailing baseline.

    A spike is more than ``deviations`` standard deviations above the baseline mean. Days
    without a full baseline window in the calendar are excluded.
    """
    tables = Tables(spark, location)
    calendar = tables.read("dim_date")
    tickets = tables.read_once("fact_fault_tickets", "exchange_id", "reported_date_id")
    daily = (
        inner_join_calendar(tickets, calendar, "reported_date_id", "full_date")
        .filter(col("exchange_id").isNotNull())
        .groupBy("exchange_id", "full_date")
        .agg(F.count("*").alias("tickets"))
        .withColumn("day", days_between(first_day(calendar), "full_date"))
    )
    day_window = Window.partitionBy("exchange_id").orderBy("day")

    def baseline_sum(value: Column) -> Column:
        # Subtracting two running sums is cheaper than a sliding window sum. Days without
        # tickets contribute zero, so they need no rows.
        sum_through_end, sum_before_start = (
            F.sum(value).over(
                day_window.rangeBetween(Window.unboundedPreceding, -days_back)
            )
            for days_back in (1, baseline_days + 1)
        )
        return coalesce(sum_through_end, lit(0)) - coalesce(sum_before_start, lit(0))

    # Scale the comparison to integers, because small counts often fall exactly on the threshold.
    count = col("tickets")
    baseline_total = col("summed")
    scaled_excess = count * baseline_days - baseline_total
    scaled_variance = col("squares") * baseline_days - _squared(baseline_total)
    return (
        daily.withColumns(
            {"summed": baseline_sum(count), "squares": baseline_sum(_squared(count))}
        )
        .filter((col("day") >= baseline_days) & (count >= min_tickets))
        .filter(
            (scaled_excess > 0)
            & (_squared(scaled_excess) > scaled_variance * deviations**2)
        )
        .select(
            "exchange_id",
            "full_date",
            "tickets",
            (baseline_total / baseline_days).alias("baseline_mean"),
            (sqrt(scaled_variance) / baseline_days).alias("baseline_stddev"),
        )
    )


def experience_effect(spark: SparkSession, location: str) -> DataFrame:
    """Fit a linear regression of resolution hours on engineer experience for each fault type."""
    tables = Tables(spark, location)
    hours = "resolution_time_hours"
    years = "experience_years"
    tickets = tables.read_once("fact_fault_tickets", "engineer_id", "fault_type", hours)
    observations = look_up(
        tickets.dropna(subset=hours),
        tables.read("dim_engineers", "engineer_id", years).dropna(),
        ["engineer_id"],
        row_id=["ticket_id"],
        how="inner",
    )

    def has_variance(col_name: str) -> Column:
        # Rounding can give a constant column a tiny variance; comparing min and max is exact.
        return F.min(col_name) < F.max(col_name)

    correlation = try_divide(
        covar_pop(hours, years), stddev_pop(hours) * stddev_pop(years)
    )
    return observations.groupBy("fault_type").agg(
        F.count("*").alias("tickets"),
        when(has_variance(years), regr_slope(hours, years)).alias("hours_per_year"),
        when(has_variance(years), regr_intercept(hours, years)).alias(
            "intercept_hours"
        ),
        when(has_variance(years) & has_variance(hours), correlation).alias(
            "correlation"
        ),
    )
