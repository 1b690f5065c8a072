"""Graph analyses of the relationships between tickets, engineers and exchanges."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, collect_list, count, explode, lit

from fieldops.operators.field_jobs import (
    JOB_KEY,
    VISIT_ORDER,
    prepare_visits_for_ordering,
)
from fieldops.operators.graphs import connected_components, find_roots, page_rank
from fieldops.operators.joins import look_up
from fieldops.operators.sequences import OrderedGroups
from fieldops.sources.scratch import materialize
from fieldops.sources.tables import Tables


def ticket_root_chains(spark: SparkSession, location: str) -> DataFrame:
    """Find each ticket's root ticket by following parent links to any depth.

    A ticket whose parent chain contains a cycle has no root and is marked ``in_loop``.
    """
    tickets = Tables(spark, location).read_once("ticket_feed", "parent_ticket_no")
    roots = find_roots(tickets.toDF("node", "parent"))
    tree_sizes = roots.groupBy("root").agg(count("*").alias("family_size"))
    return look_up(roots, tree_sizes, ["root"], row_id=["node"]).select(
        col("node").alias("ticket_no"),
        col("root").alias("root_ticket_no"),
        "depth",
        "family_size",
        col("root").isNull().alias("in_loop"),
    )


def engineer_territories(spark: SparkSession, location: str) -> DataFrame:
    """Group exchanges into territories: connected components linked by regular engineers.

    An engineer is a regular at an exchange that accounts for at least two of their tickets and at
    least 10% of their total. A territory is identified by its lowest exchange id.
    """
    key_cols = ["engineer_id", "exchange_id"]
    tickets = (
        Tables(spark, location).read_once("fact_fault_tickets", *key_cols).dropna()
    )
    ticket_counts = materialize(
        tickets.groupBy(key_cols).agg(count("*").alias("tickets"))
    )
    workloads = ticket_counts.groupBy("engineer_id").agg(
        F.sum("tickets").alias("workload")
    )
    # At most ten exchanges per engineer can meet the 10% threshold, so collect_list stays small.
    coverage = materialize(
        look_up(
            ticket_counts.filter(col("tickets") >= 2),
            workloads,
            ["engineer_id"],
            row_id=key_cols,
        )
        .filter(col("tickets") * 10 >= col("workload"))
        .groupBy("engineer_id")
        .agg(
            F.min("exchange_id").alias("source"),
            collect_list("exchange_id").alias("beat"),
        )
    )
    components = connected_components(
        coverage.select("source", explode("beat").alias("target"))
    )

    # Count each engineer once, at their regular exchange with the lowest id.
    exchanges = materialize(
        ticket_counts.select(
            col("exchange_id").alias("node"), lit(0).alias("based_here")
        )
        .union(coverage.select("source", lit(1)))
        .groupBy("node")
        .agg(F.sum("based_here").alias("based_here"))
        .join(components, "node", "left")
        .withColumn("component", coalesce("component", "node"))
    )
    territories = exchanges.groupBy("component").agg(
        F.min("node").alias("territory_id"),
        count("*").alias("exchanges"),
        F.sum("based_here").alias("engineers"),
    )
    return look_up(exchanges, territories, ["component"], row_id=["node"]).select(
        col("node").alias("exchange_id"), "territory_id", "exchanges", "engineers"
    )


def engineer_handover_rank(
    spark: SparkSession, location: str, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute each engineer's PageRank in the weighted graph of job handovers.

    Two consecutive visits to a job by different engineers count as one handover.
    """
    tables = Tables(spark, location)
    visits = tables.read_once(
        "fact_engineer_visits",
        "order_id",
        "ticket_id",
        "engineer_id",
        "scheduled_date_id",
    ).dropna(subset="engineer_id")
    handovers = (
        OrderedGroups.of(
            prepare_visits_for_ordering(visits, tables.read("dim_date")),
            JOB_KEY,
            VISIT_ORDER,
        )
        .with_previous("previous", "engineer_id")
        .rows.select(
            col("previous.engineer_id").alias("source"),
            col("engineer_id").alias("target"),
        )
        .filter(col("source") != col("target"))
        .groupBy("source", "target")
        .agg(count("*").alias("weight"))
    )
    return page_rank(handovers, iterations, damping).select(
        col("node").alias("engineer_id"),
        col("weight_in").alias("handed_in"),
        col("weight_out").alias("handed_out"),
        "score",
    )
