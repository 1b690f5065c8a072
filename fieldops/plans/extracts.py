"""Row-level extracts for drill-down and reconciliation against the views.

Extracts do not deduplicate their input, so their totals match the views.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, try_divide, try_multiply, when

from fieldops.functions import rules, integer_divide
from fieldops.functions.dates import (
    calendar_attributes,
    date_key,
    add_days,
    days_between,
)
from fieldops.functions.keys import TICKET_KEY
from fieldops.operators.calendar import with_calendar
from fieldops.operators.dimensions import with_attributes
from fieldops.sources.schemas import get_primary_key
from fieldops.sources.tables import ROW_INDEX, Tables

_ENGINEER_COLUMNS = ("engineer_name", "engineer_region", "team")


def _extract_columns(
    spark: SparkSession, location: str, table: str, **columns: Column
) -> DataFrame:
    """Select the table's primary key and the given column expressions."""
    aliased_cols = (expr.alias(name) for name, expr in columns.items())
    return (
        Tables(spark, location)
        .read(table)
        .select(get_primary_key(table), *aliased_cols)
    )


def _read_enriched_fact(
    spark: SparkSession, location: str, fact: str, *attributes: str
) -> DataFrame:
    tables = Tables(spark, location)
    row_id = [get_primary_key(fact), ROW_INDEX]
    return with_attributes(tables.read_indexed(fact), tables, attributes, row_id).drop(
        ROW_INDEX
    )


def orders_with_customer(spark: SparkSession, location: str) -> DataFrame:
    """Enrich orders with the customer's region."""
    return _read_enriched_fact(spark, location, "fact_orders", "customer_region")


def orders_with_month(spark: SparkSession, location: str) -> DataFrame:
    """Enrich orders with the year and month from the date dimension."""
    tables = Tables(spark, location)
    orders = tables.read("fact_orders")
    calendar = tables.read("dim_date")
    return with_calendar(
        orders, calendar, "order_date_id", "year", "month", "month_name"
    ).select(*orders.columns, "year", "month", "month_name")


def tickets_with_engineer(spark: SparkSession, location: str) -> DataFrame:
    """Enrich tickets with the engineer's name, region and team."""
    return _read_enriched_fact(
        spark, location, "fact_fault_tickets", *_ENGINEER_COLUMNS
    )


def tickets_with_customer(spark: SparkSession, location: str) -> DataFrame:
    """Enrich tickets with the customer's region and type."""
    return _read_enriched_fact(
        spark, location, "fact_fault_tickets", "customer_region", "customer_type"
    )


def visits_with_engineer(spark: SparkSession, location: str) -> DataFrame:
    """Enrich visits with the engineer's name, region and team."""
    return _read_enriched_fact(
        spark, location, "fact_engineer_visits", *_ENGINEER_COLUMNS
    )


def pending_orders(spark: SparkSession, location: str) -> DataFrame:
    """Return orders with status ``Pending``."""
    return (
        Tables(spark, location).read("fact_orders").filter(col("status") == "Pending")
    )


def order_promises(spark: SparkSession, location: str) -> DataFrame:
    """Return each order's SLA target and completion days with customer-facing column names."""
    return _extract_columns(
        spark,
        location,
        "fact_orders",
        service=col("order_type"),
        days_promised=col("sla_target_days"),
        days_taken=col("actual_completion_days"),
    )


def order_breach_flags(spark: SparkSession, location: str) -> DataFrame:
    """Return each order's stored SLA breach flag and its negation. Nulls propagate to both."""
    is_breached = col("sla_breached")
    return _extract_columns(
        spark, location, "fact_orders", breached=is_breached, not_breached=~is_breached
    )


def order_compliance_flags(spark: SparkSession, location: str) -> DataFrame:
    """Flag orders completed without an SLA breach; null if compliance is unknown."""
    is_compliant = rules.is_compliant("status", "sla_breached")
    return _extract_columns(spark, location, "fact_orders", compliant=is_compliant)


def order_target_checks(spark: SparkSession, location: str) -> DataFrame:
    """Flag whether each order's completion days reached its SLA target, and exceeded it."""
    days = col("actual_completion_days")
    target = col("sla_target_days")
    return _extract_columns(
        spark,
        location,
        "fact_orders",
        reached_target=days >= target,
        over_target=days > target,
    )


def order_target_usage(spark: SparkSession, location: str) -> DataFrame:
    """Return each order's ratio of completion days to SLA target; null if the target is zero."""
    usage_ratio = try_divide("actual_completion_days", "sla_target_days")
    return _extract_columns(spark, location, "fact_orders", target_used=usage_ratio)


def order_service_days(spark: SparkSession, location: str) -> DataFrame:
    """Return each order's completion days, counting same-day completion as one day."""
    days = rules.at_least_one_day("actual_completion_days")
    return _extract_columns(spark, location, "fact_orders", service_days=days)


def order_message_date_keys(spark: SparkSession, location: str) -> DataFrame:
    """Derive the date dimension keys for each order message."""
    return _extract_columns(
        spark,
        location,
        "order_feed",
        order_date_id=date_key("order_date"),
        changed_date_id=date_key("changed_at"),
    )


def order_message_deadlines(spark: SparkSession, location: str) -> DataFrame:
    """Return the order's age and due date as of each order message.

    Any SLA target yields a due date, unless the result falls outside the years 1 to 9999.
    """
    return _extract_columns(
        spark,
        location,
        "order_feed",
        age_days=days_between("order_date", col("changed_at").cast("date")),
        due_date=add_days("order_date", "sla_target_days"),
    )


def ticket_durations(spark: SparkSession, location: str) -> DataFrame:
    """Return ticket resolution times in whole hours and in days, rounding half away from zero."""
    hours = col("resolution_time_hours")
    days = F.round(hours.cast("decimal(6, 1)") / 24, 2).cast("double")
    return _extract_columns(
        spark, location, "fact_fault_tickets", hours=F.round(hours), days=days
    )


def ticket_references(spark: SparkSession, location: str) -> DataFrame:
    """Map each source ticket number to its warehouse ticket ID."""
    return _extract_columns(
        spark, location, "ticket_feed", ticket_id=TICKET_KEY.text("ticket_no")
    )


def _extract_report_date_attributes(
    spark: SparkSession, location: str, *names: str
) -> DataFrame:
    """Derive calendar attributes for new tickets, whose dates may not be in ``dim_date`` yet."""
    attributes = calendar_attributes("reported_at")
    return _extract_columns(
        spark, location, "ticket_feed", **{name: attributes[name] for name in names}
    )


def ticket_report_periods(spark: SparkSession, location: str) -> DataFrame:
    """Return the reported date, day, month, quarter and year of each new ticket."""
    return _extract_report_date_attributes(
        spark, location, "full_date", "day", "month", "quarter", "year"
    )


def ticket_report_day_names(spark: SparkSession, location: str) -> DataFrame:
    """Return the month and weekday names of each new ticket's reported date."""
    return _extract_report_date_attributes(spark, location, "month_name", "day_of_week")


def ticket_weekend_flags(spark: SparkSession, location: str) -> DataFrame:
    """Flag new tickets reported on a Saturday or Sunday."""
    return _extract_report_date_attributes(spark, location, "is_weekend")


def visit_status_flags(spark: SparkSession, location: str) -> DataFrame:
    """Return per-visit flags for each status counted in the visit view."""
    statuses = ("Completed", "Missed", "Rescheduled")
    flags = {status.lower(): col("visit_status") == status for status in statuses}
    return _extract_columns(spark, location, "fact_engineer_visits", **flags)


def visit_job_references(spark: SparkSession, location: str) -> DataFrame:
    """Return the order or ticket ID each visit references; null if both or neither are set."""
    job_id = when(
        rules.references_one_job("order_id", "ticket_id"),
        coalesce("order_id", "ticket_id"),
    )
    return _extract_columns(spark, location, "fact_engineer_visits", job_id=job_id)


def visit_return_trips(spark: SparkSession, location: str) -> DataFrame:
    """Return each visit's round-trip travel time in timesheet format (hours and minutes)."""
    round_trip_minutes = try_multiply("travel_time_minutes", lit(2))
    hours = integer_divide(round_trip_minutes, 60)
    minutes = round_trip_minutes - hours * 60
    return _extract_columns(
        spark, location, "fact_engineer_visits", hours=hours, minutes=minutes
    )


def exchange_labels(spark: SparkSession, location: str) -> DataFrame:
    """Derive a label for each exchange from its city."""
    return _extract_columns(
        spark, location, "dim_exchanges", label=rules.exchange_label("city")
    )
