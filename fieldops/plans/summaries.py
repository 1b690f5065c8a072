"""Small single-table summaries for sanity-checking a load. Rows are not deduplicated."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from fieldops.domain import VISIT_STATUSES
from fieldops.functions.measures import exact_mean
from fieldops.operators.calendar import with_calendar
from fieldops.operators.semantic import breach_pct, aggregate_order_measures
from fieldops.operators.sequences import running_total
from fieldops.sources.tables import Tables


def orders_by_type_and_status(spark: SparkSession, location: str) -> DataFrame:
    """Count orders by type and status."""
    counts_df = aggregate_order_measures(
        Tables(spark, location).read("fact_orders"), "order_type", "status"
    )
    return counts_df.select("order_type", "status", "total_orders")


def breach_rate_by_target(spark: SparkSession, location: str) -> DataFrame:
    """Compute the breach rate of completed orders for each SLA target."""
    counts_df = aggregate_order_measures(
        Tables(spark, location).read("fact_orders"), "sla_target_days"
    )
    return counts_df.select("sla_target_days", breach_pct().alias("sla_breach_pct"))


def visit_links_by_status(spark: SparkSession, location: str) -> DataFrame:
    """Count visits by status, with non-null counts for order ID, ticket ID and outcome."""
    visits_df = Tables(spark, location).read("fact_engineer_visits")
    return visits_df.groupBy("visit_status").agg(
        count("visit_id").alias("total_visits"),
        count("order_id").alias("with_order"),
        count("ticket_id").alias("with_ticket"),
        count("visit_outcome").alias("with_outcome"),
    )


def visit_statuses_by_slot(spark: SparkSession, location: str) -> DataFrame:
    """Count visits in each standard status, per appointment slot."""
    visits_df = Tables(spark, location).read("fact_engineer_visits")
    status_counts = (
        count_if(col("visit_status") == s).alias(s.lower()) for s in VISIT_STATUSES
    )
    return visits_df.groupBy("appointment_slot").agg(*status_counts)


def _aggregate_by_fault_type(
    spark: SparkSession, location: str, agg_expr: Column
) -> DataFrame:
    return (
        Tables(spark, location)
        .read("fact_fault_tickets")
        .groupBy("fault_type")
        .agg(agg_expr)
    )


def mean_resolution_by_fault_type(spark: SparkSession, location: str) -> DataFrame:
    """Return the mean resolution time per fault type."""
    mean_hours = exact_mean("resolution_time_hours", places=1)
    return _aggregate_by_fault_type(
        spark, location, mean_hours.alias("avg_resolution_hours")
    )


def fastest_resolution_by_fault_type(spark: SparkSession, location: str) -> DataFrame:
    """Return the minimum resolution time per fault type. Zero or less indicates bad records."""
    min_hours = F.min("resolution_time_hours")
    return _aggregate_by_fault_type(
        spark, location, min_hours.alias("min_resolution_hours")
    )


def slowest_resolution_by_fault_type(spark: SparkSession, location: str) -> DataFrame:
    """Return the maximum resolution time per fault type."""
    max_hours = F.max("resolution_time_hours")
    return _aggregate_by_fault_type(
        spark, location, max_hours.alias("max_resolution_hours")
    )


def monthly_fault_trend(spark: SparkSession, location: str) -> DataFrame:
    """Count tickets by month and fault type, with a running total. Undated tickets sort first."""
    tables = Tables(spark, location)
    month_cols = ["year", "month"]
    tickets_df = tables.read("fact_fault_tickets")
    calendar_df = tables.read("dim_date")
    return (
        with_calendar(tickets_df, calendar_df, "reported_date_id", *month_cols)
        .groupBy(*month_cols, "fault_type")
        .agg(count("ticket_id").alias("monthly_faults"))
        .withColumn(
            "running_total", running_total("monthly_faults", ["fault_type"], month_cols)
        )
    )
