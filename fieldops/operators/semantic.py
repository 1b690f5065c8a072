"""Semantic layer: measures for the three fact tables and the five views built on them.

Every view is driven by a fact table. All rows count, including duplicates. Facts with no matching
dimension row fall into a null group, and dimension rows with no facts are omitted.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from fieldops.functions.measures import (
    Measure,
    exact_sum,
    to_scaled_integer,
    mean_from_scaled_sum,
    percentage,
)
from fieldops.functions.rules import is_compliant
from fieldops.operators.calendar import with_calendar
from fieldops.operators.joins import aggregate_by_dimension
from fieldops.operators.sequences import running_total

# Reports group by these, not by id, so engineers with the same name, region and team share a row.
ENGINEER_COLUMNS = ("engineer_name", "region", "team")


def order_measures() -> dict[str, Measure]:
    """Return the order count and SLA measures.

    Breaches count regardless of status, while compliance requires a completed order. A null
    ``sla_breached`` flag counts as neither.
    """
    return {
        "total_orders": Measure(count("order_id")),
        "completed_orders": Measure(count_if(col("status") == "Completed")),
        "sla_breaches": Measure(count_if("sla_breached")),
        "compliant_orders": Measure(count_if(is_compliant("status", "sla_breached"))),
    }


def ticket_measures() -> dict[str, Measure]:
    hours = col("resolution_time_hours")
    return {
        "total_tickets": Measure(count("ticket_id")),
        "repeat_faults": Measure(count_if("repeat_fault")),
        "resolved_tickets": Measure(count(hours)),
        "hour_tenths": Measure(F.sum(to_scaled_integer(hours, 1))),
        "least_hours": Measure(F.min(hours), F.min),
        "most_hours": Measure(F.max(hours), F.max),
    }


def visit_measures() -> dict[str, Measure]:
    """Return the visit count and travel time measures.

    Statuses without their own measure, such as Cancelled, count only towards the total and travel.
    """
    status = col("visit_status")
    minutes = col("travel_time_minutes")
    return {
        "total_visits": Measure(count("visit_id")),
        "completed_visits": Measure(count_if(status == "Completed")),
        "missed_visits": Measure(count_if(status == "Missed")),
        "rescheduled_visits": Measure(count_if(status == "Rescheduled")),
        "timed_visits": Measure(count(minutes)),
        "travel_minutes": Measure(exact_sum(minutes)),
    }


def breach_pct() -> Column:
    return percentage("sla_breaches", "completed_orders")


def compliance_pct() -> Column:
    return percentage("compliant_orders", "completed_orders")


def repeat_pct() -> Column:
    return percentage("repeat_faults", "total_tickets")


def completion_pct() -> Column:
    return percentage("completed_visits", "total_visits")


def mean_resolution_hours() -> Column:
    return mean_from_scaled_sum("hour_tenths", "resolved_tickets", places=1)


def aggregate_order_measures(orders: DataFrame, *by: str) -> DataFrame:
    """Aggregate the order measures by columns of the orders table."""
    return orders.groupBy(*by).agg(
        *(m.aggregate.alias(n) for n, m in order_measures().items())
    )


def aggregate_sla_counts(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Aggregate the order measures by customer region and order type."""
    by = ["region", "order_type"]
    return aggregate_by_dimension(
        orders, customers, ["customer_id"], by, order_measures()
    )


def compute_sla_rates(counts: DataFrame) -> DataFrame:
    """Compute the SLA view's columns from the output of ``aggregate_sla_counts``."""
    return counts.select(
        "region",
        "order_type",
        "total_orders",
        "completed_orders",
        col("sla_breaches").alias("sla_breached_count"),
        breach_pct().alias("sla_breach_pct"),
        compliance_pct().alias("sla_compliance_pct"),
    )


def sla_compliance(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Return breach and compliance rates relative to completed orders. They need not sum to 100."""
    return compute_sla_rates(aggregate_sla_counts(orders, customers))


def engineer_fault_performance(tickets: DataFrame, engineers: DataFrame) -> DataFrame:
    """Return ticket counts, resolution times and repeat faults by engineer."""
    return aggregate_by_dimension(
        tickets, engineers, ["engineer_id"], ENGINEER_COLUMNS, ticket_measures()
    ).select(
        *ENGINEER_COLUMNS,
        "total_tickets",
        mean_resolution_hours().alias("avg_resolution_hours"),
        F.round("least_hours", 1).alias("min_resolution_hours"),
        F.round("most_hours", 1).alias("max_resolution_hours"),
        col("repeat_faults").alias("repeat_faults_handled"),
    )


def monthly_order_trend(orders: DataFrame, calendar: DataFrame) -> DataFrame:
    """Return order counts by month and type, with a running total that continues across years.

    Orders outside the calendar fall into a null month that sorts first, so they are included in
    every running total for their type.
    """
    month_columns = ["year", "month", "month_name"]
    return (
        with_calendar(orders, calendar, "order_date_id", *month_columns)
        .groupBy(*month_columns, "order_type")
        .agg(count("order_id").alias("monthly_orders"))
        .withColumn(
            "running_total",
            running_total("monthly_orders", ["order_type"], month_columns[:2]),
        )
    )


def engineer_visit_performance(visits: DataFrame, engineers: DataFrame) -> DataFrame:
    """Return visit status counts, completion rate and average travel time by engineer."""
    avg_travel = mean_from_scaled_sum(
        col("travel_minutes") * 10, "timed_visits", places=1
    )
    return aggregate_by_dimension(
        visits, engineers, ["engineer_id"], ENGINEER_COLUMNS, visit_measures()
    ).select(
        *ENGINEER_COLUMNS,
        "total_visits",
        "completed_visits",
        "missed_visits",
        "rescheduled_visits",
        completion_pct().alias("completion_rate_pct"),
        avg_travel.alias("avg_travel_minutes"),
    )


def repeat_fault_rate(tickets: DataFrame, customers: DataFrame) -> DataFrame:
    """Return the repeat-fault rate and average resolution time by customer region and type."""
    by = ["region", "customer_type"]
    counts = aggregate_by_dimension(
        tickets, customers, ["customer_id"], by, ticket_measures()
    )
    return counts.select(
        *by,
        col("total_tickets").alias("total_faults"),
        "repeat_faults",
        repeat_pct().alias("repeat_fault_rate_pct"),
        mean_resolution_hours().alias("avg_resolution_hours"),
    )
