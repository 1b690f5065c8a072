"""Analyses of provisioning orders and their SLA performance."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    collect_list,
    collect_set,
    count,
    count_if,
    create_map,
    explode,
    grouping,
    grouping_id,
    inline,
    lit,
    map_from_entries,
    sqrt,
    struct,
    try_divide,
    try_element_at,
    when,
)

from fieldops.functions.dates import days_between
from fieldops.functions.measures import Measure, exact_sum
from fieldops.operators.calendar import (
    fill_missing_days,
    last_day,
    inner_join_calendar,
    with_calendar,
)
from fieldops.operators.dimensions import with_attributes
from fieldops.operators.feeds import ORDER_VERSION
from fieldops.operators.joins import aggregate_by_dimension, look_up
from fieldops.operators.semantic import (
    breach_pct,
    aggregate_order_measures,
    order_measures,
)
from fieldops.operators.sequences import OrderedGroups
from fieldops.sources.scratch import materialize
from fieldops.sources.tables import Tables
from fieldops.warehouse import Warehouse

_WIDE_ATTRIBUTES = (
    "customer_region",
    "customer_type",
    "engineer_name",
    "engineer_region",
    "team",
    "exchange_name",
    "exchange_region",
)


def orders_wide(
    spark: SparkSession, location: str, output: str | None = None
) -> DataFrame:
    """Write the denormalized ``orders_wide`` table: one row per order with dimension attributes.

    Intended for self-service reporting without joins. Unmatched foreign keys give null attributes.
    """
    tables = Tables(spark, location)
    calendar = tables.read("dim_date")
    wide = with_attributes(
        tables.read_once("fact_orders"), tables, _WIDE_ATTRIBUTES, ["order_id"]
    )
    wide = with_calendar(wide, calendar, "order_date_id", "full_date", "year", "month")
    foreign_keys = ("customer_id", "exchange_id", "engineer_id", "order_date_id")
    return Warehouse(spark, output).store("orders_wide", wide.drop(*foreign_keys))


def sla_slicer_cube(spark: SparkSession, location: str) -> DataFrame:
    """Build a cube of SLA measures and distinct customers over region, order type and year.

    ``rolled_up`` is a bitmask that distinguishes subtotals from actual nulls: 4 if region is
    rolled up, 2 for order type and 1 for year.
    """
    tables = Tables(spark, location)
    calendar = tables.read("dim_date")
    orders = with_calendar(
        tables.read("fact_orders"), calendar, "order_date_id", "year"
    )
    count_cols = ("total_orders", "completed_orders", "sla_breaches")
    sum_exprs = [F.sum(name).alias(name) for name in count_cols]

    # Each customer has one region, so grouping by customer and the other two dimensions first
    # turns the distinct count into a plain count and expands the rows 4x instead of 8x.
    customer_cols = ["region", "customer_id"]
    grouping_sets = ([], ["year"], ["order_type"], ["order_type", "year"])
    customer_cells = (
        aggregate_order_measures(orders, "customer_id", "order_type", "year")
        .join(tables.read("dim_customers", *customer_cols), "customer_id", "left")
        .groupingSets(
            [customer_cols + cols for cols in grouping_sets],
            *customer_cols,
            "order_type",
            "year",
        )
        .agg(grouping_id().alias("cell"), *sum_exprs)
    )
    cell_cols = ["cell", "order_type", "year"]
    return (
        customer_cells.groupingSets(
            [cell_cols, [*cell_cols, "region"]], *cell_cols, "region"
        )
        .agg(
            grouping("region").alias("all_regions"),
            *sum_exprs,
            count("customer_id").alias("customers"),
        )
        .select(
            (F.col("all_regions") * 4 + F.col("cell")).alias("rolled_up"),
            "region",
            "order_type",
            "year",
            *count_cols,
            "customers",
            breach_pct().alias("sla_breach_pct"),
        )
    )


def rolling_breach_rate(
    spark: SparkSession, location: str, days: int = 28
) -> DataFrame:
    """Compute each region's breach rate over a rolling window for every calendar day."""
    tables = Tables(spark, location)
    calendar = tables.read("dim_date")
    orders = inner_join_calendar(
        tables.read("fact_orders"), calendar, "order_date_id", "full_date"
    )
    daily_counts = aggregate_by_dimension(
        orders,
        tables.read("dim_customers"),
        ["customer_id"],
        ["region", "full_date"],
        order_measures(),
    ).select("region", "full_date", "completed_orders", "sla_breaches")
    window = Window.partitionBy("region").orderBy("full_date").rowsBetween(1 - days, 0)
    return (
        fill_missing_days(daily_counts, ["region"], calendar)
        .withColumns(
            {c: F.sum(c).over(window) for c in ("completed_orders", "sla_breaches")}
        )
        .withColumn("breach_rate", try_divide("sla_breaches", "completed_orders"))
    )


def order_growth_by_month(spark: SparkSession, location: str) -> DataFrame:
    """Return monthly order counts per exchange with month-over-month and year-over-year growth."""
    tables = Tables(spark, location)
    calendar = tables.read("dim_date").withColumn(
        "index", F.col("year") * 12 + F.col("month")
    )
    months = calendar.select(collect_set(struct("year", "month", "index"))).scalar()
    # Each exchange's history map is bounded: at most one entry per calendar month.
    histories = (
        inner_join_calendar(
            tables.read("fact_orders"), calendar, "order_date_id", "index"
        )
        .groupBy("exchange_id", "index")
        .count()
        .groupBy("exchange_id")
        .agg(map_from_entries(collect_list(struct("index", "count"))).alias("history"))
    )
    order_count = coalesce(try_element_at("history", "index"), lit(0))

    def compute_growth(months_back: int) -> Column:
        prior_count = try_element_at("history", F.col("index") - months_back)
        return (order_count - prior_count) / prior_count

    return (
        tables.read("dim_exchanges", "exchange_id")
        .join(histories, "exchange_id", "left")
        .withColumn("months", months)
        .select("exchange_id", "history", inline("months"))
        .select(
            "exchange_id",
            "year",
            "month",
            order_count.alias("monthly_orders"),
            compute_growth(1).alias("month_growth"),
            compute_growth(12).alias("year_growth"),
        )
    )


def pending_order_ageing(spark: SparkSession, location: str) -> DataFrame:
    """Count pending and overdue orders by region and age band as of the last calendar date."""
    tables = Tables(spark, location)
    calendar = tables.read("dim_date")
    pending = tables.read_once(
        "fact_orders", "customer_id", "order_date_id", "status", "sla_target_days"
    ).filter(F.col("status") == "Pending")
    age = F.col("age")
    age_band = (
        when(age <= 7, "0-7")
        .when(age <= 30, "8-30")
        .when(age <= 90, "31-90")
        .when(age > 90, "91+")
        .otherwise("unknown")
    )
    aged_orders = (
        with_calendar(pending, calendar, "order_date_id", "full_date")
        .withColumn("age", days_between("full_date", last_day(calendar)))
        .withColumn("age_band", age_band)
    )
    measures = {
        "pending_orders": Measure(count("*")),
        "overdue_orders": Measure(count_if(age > F.col("sla_target_days"))),
        "oldest_days": Measure(F.max(age), F.max),
    }
    return aggregate_by_dimension(
        aged_orders,
        tables.read("dim_customers"),
        ["customer_id"],
        ["region", "age_band"],
        measures,
    )


def order_status_history(spark: SparkSession, location: str) -> DataFrame:
    """Build each order's status intervals (SCD Type 2) from its messages in version order."""
    messages = Tables(spark, location).read_once(
        "order_feed", "order_id", "changed_at", "status"
    )
    previous = F.col("previous")
    is_interval_start = previous.isNull() | ~previous["status"].eqNullSafe(
        F.col("status")
    )
    numbered_messages = (
        OrderedGroups.of(messages, ["order_id"], ORDER_VERSION)
        .with_previous("previous", "status")
        .with_count("spell_no", where=is_interval_start)
        .rows
    )
    # A status change opens one interval and closes the previous one, so emit a row for each.
    is_status_change = is_interval_start & previous.isNotNull()
    end_flags = when(is_status_change, lit([False, True])).otherwise(lit([False]))
    is_interval_end = F.col("ends_spell")
    return (
        numbered_messages.withColumn("ends_spell", explode(end_flags))
        .groupBy(
            "order_id",
            (F.col("spell_no") - is_interval_end.cast("int")).alias("spell_no"),
            when(is_interval_end, previous["status"])
            .otherwise(F.col("status"))
            .alias("status"),
        )
        .agg(
            count_if(~is_interval_end).alias("messages"),
            F.min("changed_at").alias("valid_from"),
            F.max(when(is_interval_end, F.col("changed_at"))).alias("valid_to"),
        )
        .withColumn("is_current", F.col("valid_to").isNull())
    )


def missed_visit_sla_impact(spark: SparkSession, location: str) -> DataFrame:
    """Return breach rate and completion time of completed orders by type and missed visit count."""
    tables = Tables(spark, location)
    missed_counts = (
        tables.read_once("fact_engineer_visits", "order_id", "visit_status")
        .filter((F.col("visit_status") == "Missed") & F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(count("*").alias("misses"))
    )
    completed_orders = (
        tables.read("fact_orders")
        .filter(F.col("status") == "Completed")
        .dropDuplicates(["order_id"])
    )
    band = (
        when(F.col("misses") >= 2, "2+").when(F.col("misses") == 1, "1").otherwise("0")
    )
    days = F.col("actual_completion_days")
    mean_days = try_divide(exact_sum(days).cast("double"), count(days))
    return (
        completed_orders.join(missed_counts, "order_id", "left")
        .groupBy("order_type", band.alias("missed_band"))
        .agg(
            count("*").alias("completed_orders"),
            count_if("sla_breached").alias("sla_breaches"),
            (count_if("sla_breached") / count("*")).alias("breach_rate"),
            mean_days.alias("avg_completion_days"),
        )
    )


def adjusted_breach_outliers(
    spark: SparkSession, location: str, deviations: int = 3
) -> DataFrame:
    """Flag SLA breach outliers among regions, engineers and exchanges, adjusted for order mix.

    A completed order's expected breach rate is the overall rate for its type and SLA target. A unit
    is ``worse`` or ``better`` only if its breach count is more than ``deviations`` standard
    deviations from the expected count.
    """
    tables = Tables(spark, location)
    mix_cols = ["order_type", "sla_target_days"]
    unit_cols = {
        "region": "customer_region",
        "engineer": "engineer_id",
        "exchange": "exchange_id",
    }
    eligible_orders = tables.read_once(
        "fact_orders",
        "customer_id",
        "engineer_id",
        "exchange_id",
        "status",
        "sla_breached",
        *mix_cols,
    ).filter((F.col("status") == "Completed") & F.col("sla_breached").isNotNull())
    unit_map = create_map(
        *(col for kind in unit_cols for col in (lit(kind), unit_cols[kind]))
    )
    unit_counts = materialize(
        with_attributes(
            eligible_orders, tables, ["customer_region"], row_id=["order_id"]
        )
        .select(explode(unit_map).alias("unit_kind", "unit"), *mix_cols, "sla_breached")
        .groupBy("unit_kind", "unit", struct(*mix_cols).alias("mix"))
        .agg(count("*").alias("orders"), count_if("sla_breached").alias("breaches"))
    )
    baseline_rates = (
        unit_counts.filter(F.col("unit_kind") == "region")
        .groupBy("mix")
        .agg((F.sum("breaches") / F.sum("orders")).alias("rate"))
    )
    expected = F.col("orders") * F.col("rate")
    excess = F.col("sla_breaches") - F.col("expected_breaches")
    # Add a tolerance so floating-point error cannot flag a unit that is exactly on the threshold.
    threshold = deviations * F.col("breach_stddev") * (1 + 1e-12)
    verdict = when(excess > threshold, "worse").when(excess < -threshold, "better")
    return (
        look_up(unit_counts, baseline_rates, ["mix"], row_id=["unit_kind", "unit"])
        .groupBy("unit_kind", "unit")
        .agg(
            F.sum("orders").alias("judged_orders"),
            F.sum("breaches").alias("sla_breaches"),
            F.sum(expected).alias("expected_breaches"),
            sqrt(F.sum(expected * (1 - F.col("rate")))).alias("breach_stddev"),
        )
        .withColumn("breach_ratio", try_divide("sla_breaches", "expected_breaches"))
        .withColumn("verdict", verdict.otherwise("as expected"))
    )
