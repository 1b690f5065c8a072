"""Approximate aggregations using mergeable sketches with known error bounds."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    spark_partition_id,
)

from fieldops.functions.measures import Measure
from fieldops.operators.calendar import inner_join_calendar
from fieldops.operators.joins import aggregate_by_dimension, look_up
from fieldops.sources.tables import ROW_INDEX, Tables
from fieldops.warehouse import Warehouse

# 2^14 HyperLogLog buckets give a standard error of 0.8% and use at most 16 kB.
HLL_BITS = 14
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000
# A sketch tracking n customers overestimates a count by at most 2.7 / n of all tickets. Capacity is
# this factor times 1 / share (the most customers that can qualify); Spark's limit is one million.
TRACKED_ITEMS_FACTOR = 15
MAX_TRACKED_ITEMS = 1_000_000
# Merge per-partition sketches into this many groups first to avoid a single-task bottleneck.
MERGE_GROUPS = 256


def approx_affected_customers(
    spark: SparkSession, location: str, output: str | None = None
) -> DataFrame:
    """Estimate distinct customers with faults by exchange region, per month and per year.

    Monthly sketches are stored as ``affected_customer_sketches`` and merged to produce the yearly
    rows, which have a null month. They can be rolled up to any other period in the same way.
    """
    tables = Tables(spark, location)
    tickets = tables.read("fact_fault_tickets").dropna(subset="customer_id")
    monthly_sketches = aggregate_by_dimension(
        inner_join_calendar(
            tickets, tables.read("dim_date"), "reported_date_id", "year", "month"
        ),
        tables.read("dim_exchanges"),
        ["exchange_id"],
        ["region", "year", "month"],
        {
            "ticket_rows": Measure(count("*")),
            "customers": Measure(
                hll_sketch_agg("customer_id", HLL_BITS), hll_union_agg
            ),
        },
    )
    yearly_keys = ["region", "year"]
    monthly_keys = ["region", "year", "month"]
    return (
        Warehouse(spark, output)
        .store("affected_customer_sketches", monthly_sketches)
        .groupingSets([yearly_keys, monthly_keys], *monthly_keys)
        .agg(
            F.sum("ticket_rows").alias("ticket_rows"),
            hll_sketch_estimate(hll_union_agg("customers")).alias("approx_customers"),
        )
    )


def approx_travel_percentiles(spark: SparkSession, location: str) -> DataFrame:
    """Estimate p50, p90 and p99 travel time by engineer region and team."""
    tables = Tables(spark, location)
    minutes_col = "travel_time_minutes"
    percentiles = (50, 90, 99)
    visits = tables.read_indexed("fact_engineer_visits").dropna(subset=minutes_col)
    engineers = tables.read("dim_engineers", "engineer_id", "region", "team")
    quantiles = percentile_approx(
        minutes_col, [p / 100 for p in percentiles], QUANTILE_ACCURACY
    )
    return (
        look_up(visits, engineers, ["engineer_id"], row_id=["visit_id", ROW_INDEX])
        .groupBy("region", "team")
        .agg(
            count("*").alias("timed_visits"),
            *(quantiles[i].alias(f"p{p}_minutes") for i, p in enumerate(percentiles)),
        )
    )


def approx_frequent_fault_customers(
    spark: SparkSession, location: str, share: float = 0.0015
) -> DataFrame:
    """Find accounts with at least ``share`` of all tickets, without exact per-customer counts.

    The frequent-items sketch is sized from ``share`` and never underestimates a count. The result
    includes every account that meets the threshold and none below 80% of it. Raises ValueError if
    ``share`` is too small for that guarantee or greater than 1.
    """
    if not TRACKED_ITEMS_FACTOR / MAX_TRACKED_ITEMS <= share <= 1:
        raise ValueError(
            f"share must be from {TRACKED_ITEMS_FACTOR / MAX_TRACKED_ITEMS:f} to 1. "
            "For rarer accounts, use the exact counts of customer_service_summary."
        )
    capacity = lit(round(TRACKED_ITEMS_FACTOR / share))
    sketch = call_function("approx_top_k_accumulate", "customer_id", capacity)
    merged_sketch = call_function("approx_top_k_combine", "sketch", capacity)
    top_k_estimates = call_function("approx_top_k_estimate", "sketch", capacity)
    return (
        Tables(spark, location)
        .read("fact_fault_tickets", "customer_id")
        .dropna()
        .withColumn("group", spark_partition_id() % MERGE_GROUPS)
        .groupBy("group")
        .agg(sketch.alias("sketch"), count("*").alias("rows"))
        # Group by a constant so that empty input yields no sketch row, unlike a global aggregate.
        .groupBy(lit("all"))
        .agg(merged_sketch.alias("sketch"), F.sum("rows").alias("total_rows"))
        .select(
            inline(top_k_estimates).alias("customer_id", "approx_faults"), "total_rows"
        )
        .filter(col("approx_faults") >= col("total_rows") * share)
    )
