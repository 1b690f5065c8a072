"""Analyses of customer accounts."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lit,
    lower,
    replace,
    when,
)

from fieldops.operators.calendar import with_calendar
from fieldops.operators.field_jobs import JOB_KEY, union_jobs, with_job_key
from fieldops.operators.graphs import connected_components
from fieldops.operators.joins import look_up
from fieldops.operators.sequences import top_n_per_group
from fieldops.operators.similarity import build_one_edit_edges
from fieldops.sources.scratch import materialize
from fieldops.sources.tables import Tables

# Sentinel for an unknown postcode, normalized to lowercase with no spaces.
UNKNOWN_POSTCODE = "xx00xx"


def customer_service_summary(spark: SparkSession, location: str) -> DataFrame:
    """Summarize orders, faults and their associated visits in one row per customer."""
    tables = Tables(spark, location)
    visits = tables.read_once(
        "fact_engineer_visits", "order_id", "ticket_id", "visit_status"
    )
    visits_per_job = (
        with_job_key(visits)
        .groupBy(JOB_KEY)
        .agg(
            count("*").alias("visits"),
            count_if(col("visit_status") == "Missed").alias("missed"),
        )
    )
    jobs = union_jobs(tables.read("fact_orders"), tables.read("fact_fault_tickets"))
    is_fault = col("job_kind") == "ticket"
    activity = (
        with_calendar(jobs, tables.read("dim_date"), "job_date_id", "full_date")
        .join(visits_per_job, JOB_KEY, "left")
        .groupBy("customer_id")
        .agg(
            count_if(~is_fault).alias("total_orders"),
            count_if("sla_breached").alias("sla_breaches"),
            count_if(is_fault).alias("total_faults"),
            count_if("repeat_fault").alias("repeat_faults"),
            F.sum("visits").alias("total_visits"),
            F.sum("missed").alias("missed_visits"),
            F.max(when(is_fault, col("full_date"))).alias("last_fault_date"),
        )
    )
    customers = tables.read("dim_customers", "customer_id")
    return customers.join(activity, "customer_id", "left").fillna(0)


def top_fault_customers(
    spark: SparkSession, location: str, places: int = 10
) -> DataFrame:
    """Return each region's top customers by fault count, with their share of the regional total."""
    tables = Tables(spark, location)
    fault_counts = (
        tables.read_once("fact_fault_tickets", "customer_id")
        .groupBy("customer_id")
        .agg(count("*").alias("total_faults"))
        .join(tables.read("dim_customers"), "customer_id")
    )
    with_sort_key = fault_counts.withColumn("minus_faults", -col("total_faults"))
    top_customers = top_n_per_group(
        with_sort_key, ["region"], ["minus_faults", "customer_id"], places, "place"
    )
    region_totals = fault_counts.groupBy(col("region").alias("of_region")).agg(
        F.sum("total_faults").alias("region_faults")
    )
    return top_customers.join(
        region_totals, col("region").eqNullSafe(col("of_region"))
    ).select(
        "region",
        "place",
        "customer_id",
        "customer_name",
        "total_faults",
        (col("total_faults") / col("region_faults")).alias("region_share"),
    )


def _normalize_column(name: str) -> Column:
    return replace(lower(name), lit(" "), lit("")).alias(name)


def duplicate_customer_groups(spark: SparkSession, location: str) -> DataFrame:
    """Group duplicate customer accounts, which would otherwise hide repeat faults.

    Accounts match if their postcodes are equal and their names are within edit distance 1,
    ignoring case and spaces. Each group is a connected component whose master is the lowest
    customer ID. An account without a valid name or postcode forms a singleton group.
    """
    match_keys = ["postcode", "customer_name"]
    customers = Tables(spark, location).read("dim_customers")
    accounts = customers.select("customer_id", *map(_normalize_column, match_keys))
    is_matchable = (col("customer_name") != "") & ~col("postcode").isin(
        "", UNKNOWN_POSTCODE
    )
    # Collapse exact matches into one node, identified by the lowest customer ID.
    nodes = materialize(
        accounts.filter(is_matchable)
        .groupBy(match_keys)
        .agg(F.min("customer_id").alias("node"), count("*").alias("accounts"))
    )
    components = connected_components(
        build_one_edit_edges(nodes, "customer_name", within="postcode")
    )
    members = materialize(
        nodes.join(components, "node", "left")
        .filter(col("component").isNotNull() | (col("accounts") > 1))
        .withColumn("component", coalesce("component", "node"))
    )
    groups = members.groupBy("component").agg(
        F.min("node").alias("master"), F.sum("accounts").alias("size")
    )
    group_lookup = look_up(members, groups, ["component"], row_id=["node"])
    return look_up(accounts, group_lookup, match_keys, row_id=["customer_id"]).select(
        "customer_id",
        coalesce("master", "customer_id").alias("master_customer_id"),
        coalesce("size", lit(1)).alias("group_size"),
    )
