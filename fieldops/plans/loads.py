"""Warehouse load and validation jobs. Every load is safe to rerun after an interruption.

Without a ``warehouse`` location, a load is a trial run that writes to the cluster's shared
working directory.
"""

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct

from fieldops.functions.measures import exact_sum, total
from fieldops.operators.calendar import build_calendar
from fieldops.plans.findings import headline_findings
from fieldops.sources.literals import literal_frame
from fieldops.sources.schemas import STAR, get_primary_key
from fieldops.sources.tables import Tables
from fieldops.warehouse import (
    Warehouse,
    check_columns,
    run_concurrently,
    validate_star_schema,
)


def scan_table(
    spark: SparkSession, location: str, table: str = "fact_orders"
) -> DataFrame:
    """Read a warehouse table by name using its declared schema."""
    return Warehouse(spark, location).register(table)


def load_star_schema(
    spark: SparkSession,
    location: str,
    warehouse: str | None = None,
    drop_copies: bool = False,
) -> DataFrame:
    """Overwrite the seven warehouse tables from the source and return their row counts.

    Rows are written as is by default. ``drop_copies`` deduplicates them on load, which avoids
    a deduplication shuffle in every downstream analysis.
    """
    return Warehouse.load(Tables(spark, location), warehouse, drop_copies).row_counts()


def load_overwrite(
    spark: SparkSession, location: str, warehouse: str | None = None
) -> DataFrame:
    """Write the raw visits, then overwrite them with a deduplicated extract.

    Returns control totals for the stored table by status. The row and visit counts match if the
    first load was fully replaced.
    """
    table = "fact_engineer_visits"
    source = Tables(spark, location)
    target = Warehouse.for_loading(source, warehouse)
    target.store(table, source.read(table))
    return (
        target.store(table, source.read_once(table), free_of_copies=True)
        .groupBy("visit_status")
        .agg(
            count("*").alias("stored_rows"),
            count_distinct("visit_id").alias("visits"),
            exact_sum("travel_time_minutes").try_cast("bigint").alias("travel_minutes"),
        )
    )


def load_stage_and_commit(
    spark: SparkSession,
    location: str,
    warehouse: str | None = None,
    check: Callable[[DataFrame], bool] | None = None,
) -> DataFrame:
    """Load the star schema, stage each table twice, and report the row counts visible to readers.

    The first staged load is deduplicated and the second is raw. Each is written alongside the live
    table, validated as written, and then committed or rejected. Validation requires unique primary
    keys unless a custom ``check`` of the staged rows is given.
    """
    source = Tables(spark, location)
    target = Warehouse.load(source, warehouse)

    def stage_load(load_no: int, name: str, df: DataFrame) -> tuple:
        metrics = {}

        def validate(staged: DataFrame) -> bool:
            key_counts = staged.groupBy(get_primary_key(name)).count()
            metrics["staged"], num_keys = key_counts.agg(
                total("count"), count("*")
            ).first()
            metrics.update(
                surplus=metrics["staged"] - num_keys, live=target.read(name).count()
            )
            return check(staged) if check else not metrics["surplus"]

        committed = target.offer(name, df, validate)
        rows_after = target.read(name).count()
        return (
            load_no,
            name,
            metrics["staged"],
            metrics["surplus"],
            committed,
            metrics["live"],
            rows_after,
        )

    def stage_both_loads(name: str) -> list[tuple]:
        return [
            stage_load(1, name, source.read_once(name)),
            stage_load(2, name, source.read(name)),
        ]

    return literal_frame(
        spark,
        [
            report
            for reports in run_concurrently(spark, stage_both_loads, STAR)
            for report in reports
        ],
        "load_no bigint, table_name string, staged_rows bigint, surplus_rows bigint, "
        "committed boolean, rows_while_staged bigint, rows_after bigint",
    )


def schema_columns(
    spark: SparkSession, location: str, table: str | None = None
) -> DataFrame:
    """Compare stored and declared column types for the star schema or a single table."""
    checks = check_columns(Tables(spark, location), [table] if table else STAR)
    return literal_frame(
        spark,
        [(*check, check.is_valid) for check in checks],
        "table_name string, column_name string, ordinal_position bigint, data_type string, "
        "declared_type string, is_valid boolean",
    )


def refresh_and_report(
    spark: SparkSession,
    location: str,
    warehouse: str | None = None,
    drop_copies: bool = False,
) -> DataFrame:
    """Load and validate the star schema, publish the views and return the headline KPIs."""
    target = Warehouse.load(Tables(spark, location), warehouse, drop_copies)
    validate_star_schema(target)
    Warehouse.open(spark, target.location)
    return headline_findings(spark, target.location)


def calendar_dimension(spark: SparkSession, location: str) -> DataFrame:
    """Rebuild the date dimension to span the existing calendar and all order messages."""
    tables = Tables(spark, location)
    dates = tables.read("dim_date", "full_date").union(
        tables.read("order_feed").select(col("changed_at").cast("date"))
    )
    return build_calendar(
        spark, *dates.agg(F.min("full_date"), F.max("full_date")).first()
    )


def extend_calendar(
    spark: SparkSession, location: str, warehouse: str | None = None
) -> DataFrame:
    """Extend the calendar to the end of the year of the latest order message.

    Writes the extended date dimension and returns the dates missing from the source calendar.
    The warehouse may be the source itself. Existing dates are not duplicated.
    """
    source = Tables(spark, location)
    target = Warehouse(spark, warehouse)
    calendar = source.read("dim_date")
    new_dates = build_calendar_extension(calendar, source)
    target.extend("dim_date", calendar.union(new_dates))
    return target.read("dim_date").join(new_dates, "date_id", "semi")


def build_calendar_extension(calendar: DataFrame, source: Tables) -> DataFrame:
    """Build rows for dates after the calendar ends, through the latest order message's year."""
    feed_year = source.read("order_feed").select(F.year(F.max("changed_at"))).scalar()
    last_date, year = calendar.agg(F.max("full_date")).select("*", feed_year).first()
    extension = build_calendar(
        source.spark, last_date, date(year, 12, 31) if year else last_date
    )
    return extension.filter(col("full_date") > last_date.isoformat())
