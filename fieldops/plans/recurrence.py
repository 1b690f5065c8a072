"""Fault recurrence analyses: the orders and faults before and after each customer's faults.

A wholesale account can own a large share of all orders and tickets, so these jobs avoid skewed
many-to-many joins on the customer. They aggregate both sides to one row per customer and day,
which is bounded by the calendar size, and apply window functions to the result.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_add,
    desc,
    lead,
    product,
    struct,
    unix_date,
    when,
)

from fieldops.functions.dates import days_between
from fieldops.functions.keys import ORDER_KEY, TICKET_KEY
from fieldops.functions.rules import MAX_ORDER_DAYS
from fieldops.operators.calendar import last_day, inner_join_calendar, with_calendar
from fieldops.operators.joins import look_up
from fieldops.operators.sequences import OrderedGroups
from fieldops.sources.tables import Tables

_CUSTOMER_DAY_KEY = ["customer_id", "full_date"]


def _get_completed_orders(orders_df: DataFrame, calendar_df: DataFrame) -> DataFrame:
    """Return completed orders with a customer and a valid completion date in ``full_date``."""
    completion_days = col("actual_completion_days")
    valid_df = orders_df.filter(
        (col("status") == "Completed")
        & col("customer_id").isNotNull()
        & completion_days.between(0, MAX_ORDER_DAYS)
    )
    dated_df = inner_join_calendar(valid_df, calendar_df, "order_date_id", "full_date")
    return dated_df.withColumn(
        "full_date", date_add("full_date", completion_days.try_cast("int"))
    )


def early_life_faults(spark: SparkSession, location: str, days: int = 28) -> DataFrame:
    """Count the customer's faults within ``days`` days after each completed new connection."""
    tables = Tables(spark, location)
    calendar_df = tables.read("dim_date")
    connections_df = (
        _get_completed_orders(tables.read("fact_orders"), calendar_df)
        .filter(col("order_type") == "New Connection")
        .select("order_id", *_CUSTOMER_DAY_KEY)
        .distinct()
    )
    tickets_df = tables.read_once(
        "fact_fault_tickets", "customer_id", "reported_date_id"
    )
    timeline_df = (
        inner_join_calendar(tickets_df, calendar_df, "reported_date_id", "full_date")
        .unionByName(connections_df, allowMissingColumns=True)
        .groupBy(_CUSTOMER_DAY_KEY)
        .agg(count("ticket_id").alias("faults"), count("order_id").alias("connections"))
    )
    customer_window = Window.partitionBy("customer_id").orderBy(unix_date("full_date"))
    lookahead_window = customer_window.rangeBetween(0, days)
    first_fault_date = F.min(when(col("faults") > 0, col("full_date"))).over(
        lookahead_window
    )
    early_faults_df = timeline_df.withColumns(
        {
            "early_faults": F.sum("faults").over(lookahead_window),
            "days_to_first_fault": days_between("full_date", first_fault_date),
        }
    ).filter(col("connections") > 0)
    return look_up(
        connections_df, early_faults_df, _CUSTOMER_DAY_KEY, row_id=["order_id"]
    ).select(
        "order_id",
        "customer_id",
        col("full_date").alias("completed_date"),
        "early_faults",
        "days_to_first_fault",
    )


def last_order_before_fault(spark: SparkSession, location: str) -> DataFrame:
    """As-of join each ticket to the customer's latest order completed by the report date.

    Ties on completion date go to the highest order number. Unmatched tickets get nulls.
    """
    tables = Tables(spark, location)
    calendar_df = tables.read("dim_date")
    tickets_df = tables.read_once(
        "fact_fault_tickets", "customer_id", "reported_date_id"
    )
    tickets_df = with_calendar(tickets_df, calendar_df, "reported_date_id", "full_date")
    reports_df = tables.read("fact_fault_tickets", "customer_id", "reported_date_id")
    fault_dates_df = inner_join_calendar(
        reports_df, calendar_df, "reported_date_id", "full_date"
    )
    order_struct = struct(
        "full_date", ORDER_KEY.number("order_id"), "order_id", "order_type"
    )
    cumulative_window = Window.partitionBy("customer_id").orderBy("full_date")
    latest_orders_df = (
        _get_completed_orders(tables.read("fact_orders"), calendar_df)
        .select(*_CUSTOMER_DAY_KEY, order_struct.alias("order"))
        .unionByName(fault_dates_df, allowMissingColumns=True)
        .groupBy(_CUSTOMER_DAY_KEY)
        .agg(F.max("order").alias("order"), count("reported_date_id").alias("reports"))
        .withColumn("order", F.max("order").over(cumulative_window))
        .filter(col("reports") > 0)
    )
    return look_up(
        tickets_df, latest_orders_df, _CUSTOMER_DAY_KEY, row_id=["ticket_id"]
    ).select(
        "ticket_id",
        "order.order_id",
        "order.order_type",
        days_between("order.full_date", "full_date").alias("days_since_order"),
    )


def repeat_faults_within_30_days(spark: SparkSession, location: str) -> DataFrame:
    """Find 30-day repeat faults per customer and type, with the previous ticket and engineer."""
    tables = Tables(spark, location)
    group_cols = ["customer_id", "fault_type"]
    tickets_df = tables.read_once(
        "fact_fault_tickets", *group_cols, "engineer_id", "reported_date_id"
    )
    tickets_df = inner_join_calendar(
        tickets_df.dropna(subset=group_cols),
        tables.read("dim_date"),
        "reported_date_id",
        "full_date",
    ).withColumn("ticket_no", TICKET_KEY.number("ticket_id"))
    return (
        OrderedGroups.of(tickets_df, group_cols, ["reported_date_id", "ticket_no"])
        .with_previous("previous", "ticket_id", "engineer_id", "full_date")
        .rows.select(
            "ticket_id",
            *group_cols,
            col("previous.ticket_id").alias("previous_ticket_id"),
            col("previous.engineer_id").alias("previous_engineer_id"),
            days_between("previous.full_date", "full_date").alias("gap_days"),
        )
        .filter(col("gap_days") <= 30)
    )


def time_to_next_fault(spark: SparkSession, location: str) -> DataFrame:
    """Compute Kaplan-Meier survival curves for the time between faults, by customer type.

    The interval after a customer's last fault is right-censored on the calendar's last day. It
    counts as at risk until then, but not as a failure.
    """
    tables = Tables(spark, location)
    calendar_df = tables.read("dim_date")
    reports_df = tables.read(
        "fact_fault_tickets", "customer_id", "reported_date_id"
    ).distinct()
    next_fault = lead("full_date").over(
        Window.partitionBy("customer_id").orderBy("full_date")
    )
    duration_days = days_between(
        "full_date", coalesce("next_fault", last_day(calendar_df))
    )
    interval_counts_df = (
        inner_join_calendar(reports_df, calendar_df, "reported_date_id", "full_date")
        .withColumn("next_fault", next_fault)
        .join(tables.read("dim_customers"), "customer_id")
        .withColumn("days", duration_days)
        .groupBy("customer_type", "days")
        .agg(count("*").alias("spells"), count("next_fault").alias("failures"))
    )
    cohort_window = Window.partitionBy("customer_type")
    conditional_survival = 1 - col("failures") / col("at_risk")
    return (
        interval_counts_df.withColumn(
            "at_risk", F.sum("spells").over(cohort_window.orderBy(desc("days")))
        )
        .filter(col("failures") > 0)
        .withColumn(
            "survival",
            product(conditional_survival).over(cohort_window.orderBy("days")),
        )
        .select("customer_type", "days", "at_risk", "failures", "survival")
    )
