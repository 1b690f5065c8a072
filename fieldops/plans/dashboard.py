"""Queries for the three dashboard pages: SLA, engineers and faults.

Rates are aggregated in two ways. ``pooled_*`` is the ratio of summed counts, so it is weighted by
group size. ``avg_*`` is the unweighted mean of a view's rates, matching a chart built on that
view. Slicers are filters on a view's rows, which Spark pushes down to the dimension scan.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, format_string, inline, lit, struct

from fieldops.functions.measures import exact_mean, percentage, total
from fieldops.operators import semantic
from fieldops.operators.joins import aggregate_by_dimension
from fieldops.operators.semantic import ENGINEER_COLUMNS, breach_pct, compliance_pct
from fieldops.sources.literals import literal_frame
from fieldops.sources.tables import Tables


def _sla_counts(spark: SparkSession, location: str) -> DataFrame:
    tables = Tables(spark, location)
    return semantic.aggregate_sla_counts(
        tables.read("fact_orders"), tables.read("dim_customers")
    )


def _fault_rates(spark: SparkSession, location: str) -> DataFrame:
    tables = Tables(spark, location)
    tickets = tables.read("fact_fault_tickets")
    customers = tables.read("dim_customers")
    return semantic.repeat_fault_rate(tickets, customers)


def _pooled_percentage(numerator: str, denominator: str) -> Column:
    return percentage(F.sum(numerator), F.sum(denominator))


def _slicer_filter(column: str, values: str | Sequence[str]) -> Column:
    return col(column).isin([values] if isinstance(values, str) else list(values))


def _explode_by_visual(df: DataFrame, **labels: Column) -> DataFrame:
    """Explode each row into one row per visual, so a single aggregation serves the whole page."""
    visuals = [
        struct(lit(name).alias("visual"), label.alias("label"))
        for name, label in labels.items()
    ]
    return df.select("*", inline(array(visuals)))


def sla_kpis(spark: SparkSession, location: str) -> DataFrame:
    """Return exactly one row with the SLA page's KPIs: orders, breaches and breach rates."""
    return _sla_counts(spark, location).agg(
        total("total_orders").alias("total_orders"),
        total("sla_breaches").alias("sla_breaches"),
        exact_mean(breach_pct(), places=2).alias("avg_breach_pct"),
        _pooled_percentage("sla_breaches", "completed_orders").alias(
            "pooled_breach_pct"
        ),
    )


def compliance_by_region(spark: SparkSession, location: str) -> DataFrame:
    """Return SLA compliance by customer region, averaged and pooled across order types."""
    return (
        _sla_counts(spark, location)
        .groupBy("region")
        .agg(
            exact_mean(compliance_pct(), places=2).alias("avg_compliance_pct"),
            _pooled_percentage("compliant_orders", "completed_orders").alias(
                "pooled_compliance_pct"
            ),
        )
    )


def orders_vs_breaches(spark: SparkSession, location: str) -> DataFrame:
    """Return order and breach counts by order type, with the breach rate across all statuses."""
    return semantic.aggregate_order_measures(
        Tables(spark, location).read("fact_orders"), "order_type"
    ).select(
        "order_type",
        "total_orders",
        "sla_breaches",
        percentage("sla_breaches", "total_orders").alias("breach_pct_of_all"),
    )


def slice_by_region(
    spark: SparkSession,
    location: str,
    regions: Sequence[str] = ("London", "North East", "Wales"),
) -> DataFrame:
    """Return the SLA page filtered by region: two charts and a KPI row that is always present."""
    filtered = _sla_counts(spark, location).filter(_slicer_filter("region", regions))
    exploded = _explode_by_visual(
        filtered,
        cards=lit(None).cast("string"),
        region=col("region"),
        order_type=col("order_type"),
    )
    cards_placeholder = literal_frame(spark, [("cards",)], "visual string")
    return (
        exploded.unionByName(cards_placeholder, allowMissingColumns=True)
        .groupBy("visual", "label")
        .agg(
            total("total_orders").alias("total_orders"),
            total("sla_breaches").alias("sla_breaches"),
            _pooled_percentage("sla_breaches", "completed_orders").alias(
                "pooled_breach_pct"
            ),
            _pooled_percentage("compliant_orders", "completed_orders").alias(
                "pooled_compliance_pct"
            ),
        )
    )


def engineer_scorecard(spark: SparkSession, location: str) -> DataFrame:
    """Return the engineer page's metrics for each engineer with at least one ticket or visit."""
    tables = Tables(spark, location)
    tickets_and_visits = tables.read("fact_fault_tickets").unionByName(
        tables.read("fact_engineer_visits").drop("ticket_id"), allowMissingColumns=True
    )
    measures = semantic.ticket_measures() | semantic.visit_measures()
    return aggregate_by_dimension(
        tickets_and_visits,
        tables.read("dim_engineers"),
        ["engineer_id"],
        ENGINEER_COLUMNS,
        measures,
    ).select(
        *ENGINEER_COLUMNS,
        "total_tickets",
        semantic.mean_resolution_hours().alias("avg_resolution_hours"),
        col("repeat_faults").alias("repeat_faults_handled"),
        "total_visits",
        semantic.completion_pct().alias("completion_rate_pct"),
    )


def visit_completion_by_engineer(spark: SparkSession, location: str) -> DataFrame:
    """Return each engineer's visit completion rate for the engineer page's bar chart."""
    tables = Tables(spark, location)
    return semantic.engineer_visit_performance(
        tables.read("fact_engineer_visits"), tables.read("dim_engineers")
    ).select(*ENGINEER_COLUMNS, "completion_rate_pct")


def slice_by_team(
    spark: SparkSession, location: str, teams: Sequence[str] = ("Repair", "Field Ops")
) -> DataFrame:
    """Return the engineer page filtered to the given teams."""
    scorecard = engineer_scorecard(spark, location).drop("total_visits")
    return scorecard.filter(_slicer_filter("team", teams))


def order_trend_series(
    spark: SparkSession, location: str, first_year: int = 2024, last_year: int = 2025
) -> DataFrame:
    """Return monthly orders for the line chart. Running totals include years before the range."""
    tables = Tables(spark, location)
    return (
        semantic.monthly_order_trend(
            tables.read("fact_orders"), tables.read("dim_date")
        )
        .filter(col("year").between(first_year, last_year))
        .select(
            format_string("%04d-%02d", "year", "month").alias("year_month"),
            "order_type",
            "monthly_orders",
            "running_total",
        )
    )


def repeat_rate_by_region(spark: SparkSession, location: str) -> DataFrame:
    """Return repeat-fault rates by customer region, averaged and pooled across customer types."""
    return (
        _fault_rates(spark, location)
        .groupBy("region")
        .agg(
            exact_mean("repeat_fault_rate_pct", places=2).alias("avg_repeat_pct"),
            _pooled_percentage("repeat_faults", "total_faults").alias(
                "pooled_repeat_pct"
            ),
        )
    )


def faults_by_customer_type(spark: SparkSession, location: str) -> DataFrame:
    """Count faults by customer type."""
    by_type = _fault_rates(spark, location).groupBy("customer_type")
    return by_type.agg(F.sum("total_faults").alias("total_faults"))


def slice_by_customer_type(
    spark: SparkSession, location: str, customer_types: Sequence[str] = ("Business",)
) -> DataFrame:
    """Return the fault page's two ticket charts filtered to the given customer types."""
    filtered = _fault_rates(spark, location).filter(
        _slicer_filter("customer_type", customer_types)
    )
    return (
        _explode_by_visual(
            filtered, region=col("region"), customer_type=col("customer_type")
        )
        .groupBy("visual", "label")
        .agg(
            F.sum("total_faults").alias("total_faults"),
            F.sum("repeat_faults").alias("repeat_faults"),
            _pooled_percentage("repeat_faults", "total_faults").alias(
                "pooled_repeat_pct"
            ),
        )
    )
