"""Headline warehouse KPIs for management reporting."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc_nulls_last,
    min_by,
    rank,
    struct,
    when,
)

from fieldops.domain import ORDER_TYPES, REGIONS
from fieldops.functions.measures import exact_mean, percentage, total
from fieldops.operators import semantic
from fieldops.operators.joins import aggregate_by_dimension
from fieldops.operators.semantic import (
    breach_pct,
    compliance_pct,
    aggregate_order_measures,
    order_measures,
)
from fieldops.plans.dashboard import faults_by_customer_type
from fieldops.sources.scratch import materialize
from fieldops.sources.tables import Tables


def _rank_by_rate(rates: DataFrame, rate_col: str) -> DataFrame:
    """Rank categories (one row each) by descending rate. Ties share a rank; nulls sort last."""
    rank_window = Window.orderBy(desc_nulls_last(rate_col))
    return rates.withColumn("rank", rank().over(rank_window).cast("bigint"))


def region_breach_ranking(spark: SparkSession, location: str) -> DataFrame:
    """Rank customer regions by SLA breach rate across all order types, highest first."""
    tables = Tables(spark, location)
    orders = tables.read("fact_orders")
    customers = tables.read("dim_customers")
    measures = order_measures()
    counts = aggregate_by_dimension(
        orders, customers, ["customer_id"], ["region"], measures
    )
    rates = counts.select("region", breach_pct().alias("pooled_breach_pct"))
    return _rank_by_rate(rates, "pooled_breach_pct")


def order_type_compliance_ranking(spark: SparkSession, location: str) -> DataFrame:
    """Rank order types by SLA compliance, highest first."""
    counts = aggregate_order_measures(
        Tables(spark, location).read("fact_orders"), "order_type"
    )
    rates = counts.select("order_type", compliance_pct().alias("pooled_compliance_pct"))
    return _rank_by_rate(rates, "pooled_compliance_pct")


def fault_share_by_customer_type(spark: SparkSession, location: str) -> DataFrame:
    """Return each customer type's fault count and percentage of all faults."""
    total_faults = Tables(spark, location).read("fact_fault_tickets").select(count("*"))
    share = percentage("total_faults", total_faults.scalar())
    return faults_by_customer_type(spark, location).withColumn("share_pct", share)


def overall_resolution_hours(spark: SparkSession, location: str) -> DataFrame:
    """Return the mean resolution time across all tickets."""
    tickets = Tables(spark, location).read("fact_fault_tickets")
    return tickets.agg(
        exact_mean("resolution_time_hours", places=1).alias("avg_resolution_hours")
    )


def completed_breach_rate(spark: SparkSession, location: str) -> DataFrame:
    """Return breaches as a percentage of completed orders, consistent with the SLA view."""
    counts = aggregate_order_measures(Tables(spark, location).read("fact_orders"))
    return counts.select(breach_pct().alias("sla_breach_pct"))


def all_orders_breach_rate(
    spark: SparkSession, location: str, by: Sequence[str] = ()
) -> DataFrame:
    """Return breaches as a percentage of orders of any status, optionally grouped by ``by``."""
    counts = aggregate_order_measures(Tables(spark, location).read("fact_orders"), *by)
    return counts.select(
        *by, percentage("sla_breaches", "total_orders").alias("breach_pct_of_all")
    )


def _sum_order_measures(counts: DataFrame, *by: str) -> DataFrame:
    return counts.groupBy(*by).agg(
        *(F.sum(name).alias(name) for name in order_measures())
    )


def _top_category(
    counts: DataFrame, category_col: str, rate: Column, valid_values: Sequence[str]
) -> Column:
    """Return the valid category with the highest rate, so a rare misspelling cannot rank first."""
    eligible = _sum_order_measures(counts, category_col).filter(
        col(category_col).isin(*valid_values) & rate.isNotNull()
    )
    return eligible.select(min_by(category_col, struct(-rate, category_col))).scalar()


def headline_findings(spark: SparkSession, location: str) -> DataFrame:
    """Return a loaded warehouse's five headline KPIs in one row, scanning each fact table once."""
    tables = Tables(spark, location)
    customers = tables.read("dim_customers")
    tickets = tables.read("fact_fault_tickets")
    orders = materialize(
        semantic.aggregate_sla_counts(tables.read("fact_orders"), customers)
    )
    faults = aggregate_by_dimension(
        tickets,
        customers,
        ["customer_id"],
        ["customer_type"],
        semantic.ticket_measures(),
    )
    residential_tickets = when(
        col("customer_type") == "Residential", col("total_tickets")
    )
    return faults.agg(
        total(residential_tickets).alias("residential"),
        *(
            F.sum(name).alias(name)
            for name in ("total_tickets", "resolved_tickets", "hour_tenths")
        ),
    ).select(
        _top_category(orders, "region", breach_pct(), REGIONS).alias("worst_region"),
        percentage("residential", "total_tickets").alias("residential_fault_pct"),
        _top_category(orders, "order_type", compliance_pct(), ORDER_TYPES).alias(
            "best_order_type"
        ),
        semantic.mean_resolution_hours().alias("avg_resolution_hours"),
        _sum_order_measures(orders)
        .select(breach_pct())
        .scalar()
        .alias("sla_breach_pct"),
    )
