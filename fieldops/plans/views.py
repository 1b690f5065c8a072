"""The five named views that SQL users and dashboards read.

A ``vw_`` job creates or replaces its view over the tables stored at the location and returns it.
"""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from fieldops import catalog
from fieldops.functions.measures import total
from fieldops.sources.literals import literal_frame
from fieldops.sources.schemas import FACTS
from fieldops.sources.tables import Tables
from fieldops.warehouse import VIEWS, Warehouse, run_concurrently

# The column in each view that counts flagged facts: SLA breaches, repeat faults or missed visits.
_FLAG_COUNT_COLUMNS = {
    "vw_sla_compliance": "sla_breached_count",
    "vw_engineer_fault_performance": "repeat_faults_handled",
    "vw_engineer_visit_performance": "missed_visits",
    "vw_repeat_fault_rate": "repeat_faults",
}


def vw_sla_compliance(spark: SparkSession, location: str) -> DataFrame:
    """Publish SLA breach and compliance rates by customer region and order type."""
    return Warehouse(spark, location).publish("vw_sla_compliance")


def vw_engineer_fault_performance(spark: SparkSession, location: str) -> DataFrame:
    """Publish ticket volume, resolution time and repeat faults by engineer."""
    return Warehouse(spark, location).publish("vw_engineer_fault_performance")


def vw_monthly_order_trend(spark: SparkSession, location: str) -> DataFrame:
    """Publish order counts by month and type, with a running total."""
    return Warehouse(spark, location).publish("vw_monthly_order_trend")


def vw_engineer_visit_performance(spark: SparkSession, location: str) -> DataFrame:
    """Publish visit statuses, completion rate and travel time by engineer."""
    return Warehouse(spark, location).publish("vw_engineer_visit_performance")


def vw_repeat_fault_rate(spark: SparkSession, location: str) -> DataFrame:
    """Publish repeat-fault rate and resolution time by customer region and type."""
    return Warehouse(spark, location).publish("vw_repeat_fault_rate")


def register_views(
    spark: SparkSession, location: str, database: str | None = None
) -> DataFrame:
    """Register the five views in the catalog and return their row and source fact row counts.

    Views are created in ``database``, or the current database by default. They are not
    materialized, so they reflect every reload. Other applications can query them through a shared
    catalog, such as a Hive metastore.
    """
    database = database or spark.catalog.currentDatabase()
    Warehouse(spark, location).publish_views(database)
    for name in VIEWS:
        spark.catalog.dropTempView(name)
    return _summarize_views(spark, database).drop("flagged_rows")


def share_views_across_sessions(
    spark: SparkSession,
    location: str,
    warehouse: str | None = None,
    database: str = "fieldops",
) -> DataFrame:
    """Load and publish the star schema, deduplicate it, and query the views from another session.

    The second session uses only the database name. It reads each view's total and flagged
    (breached, repeated or missed) fact row counts after the load (``reading_no`` 1) and after the
    fact tables are overwritten with deduplicated rows (2).
    """
    source = Tables(spark, location)
    target = Warehouse.for_loading(source, warehouse)
    source_tables = {table for view in VIEWS.values() for table in view.sources}
    run_concurrently(
        spark, lambda name: target.store(name, source.read(name)), source_tables
    )
    target.publish_views(database)
    reader_session = spark.newSession()

    def collect_view_counts(reading_no: int) -> list[tuple]:
        return [
            (reading_no, *row)
            for row in _summarize_views(reader_session, database)
            .drop("row_count")
            .collect()
        ]

    initial_counts = collect_view_counts(1)
    run_concurrently(
        spark, lambda name: target.store(name, source.read_once(name), True), FACTS
    )
    schema = (
        "reading_no bigint, view_name string, fact_rows bigint, flagged_rows bigint"
    )
    return literal_frame(spark, initial_counts + collect_view_counts(2), schema)


def materialize_views(
    spark: SparkSession,
    location: str,
    output: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Materialize the five views as small tables so that dashboards never scan the fact tables.

    Run this after each load. If ``database`` is given, the tables are also registered in it under
    the view names, where other applications and BI tools can find them.
    """
    warehouse = Warehouse(spark, location)
    extracts = Warehouse(spark, output)
    count_dfs = []
    for name in VIEWS:
        stored_df = extracts.store(name, warehouse.publish(name))
        if database:
            catalog.create_view(
                extracts, name, catalog.build_table_sql(extracts, name), database
            )
        count_dfs.append(
            stored_df.agg(lit(name).alias("view_name"), count("*").alias("stored_rows"))
        )
    return reduce(DataFrame.union, count_dfs)


def _summarize_views(spark: SparkSession, database: str) -> DataFrame:
    def summarize_view(name: str) -> DataFrame:
        flagged_count = (
            total(_FLAG_COUNT_COLUMNS[name])
            if name in _FLAG_COUNT_COLUMNS
            else lit(None)
        )
        return spark.table(f"{database}.{name}").agg(
            lit(name).alias("view_name"),
            count("*").alias("row_count"),
            total(VIEWS[name].fact_count).alias("fact_rows"),
            flagged_count.alias("flagged_rows"),
        )

    return reduce(DataFrame.union, run_concurrently(spark, summarize_view, VIEWS))
