"""Build fact tables from the raw feeds by applying the warehouse's business rules.

Each build overwrites its table under ``output`` and returns the stored rows. If ``output`` is
omitted, the build is a trial run that writes to the cluster's shared scratch directory.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, struct

from fieldops.functions import is_true, rules, integer_divide
from fieldops.functions.dates import date_from_key
from fieldops.functions.keys import TICKET_KEY
from fieldops.operators import device_reports, feeds
from fieldops.operators.sequences import latest, add_bucketed_row_numbers
from fieldops.sources.scratch import materialize, release
from fieldops.sources.tables import Tables
from fieldops.warehouse import Warehouse

VISIT_QUARANTINE = "visit_quarantine"
# Maximum number of a customer's tickets sorted in a single bucket.
TICKETS_PER_BUCKET = 1_000_000


def _open_source_and_output(
    spark: SparkSession, location: str, output: str | None
) -> tuple[Tables, Warehouse]:
    source = Tables(spark, location)
    return source, Warehouse.for_loading(source, output)


def build_fact_orders(
    spark: SparkSession, location: str, output: str | None = None
) -> DataFrame:
    """Build facts from each order's latest message, with date key, completion days and SLA flag."""
    source, warehouse = _open_source_and_output(spark, location, output)
    orders = feeds.build_order_facts(source.read("order_feed"))
    return warehouse.store("fact_orders", orders, free_of_copies=True)


def build_fact_fault_tickets(
    spark: SparkSession, location: str, output: str | None = None
) -> DataFrame:
    """Build ticket facts from fault reports, with ticket ID, date keys and repeat flag."""
    source, warehouse = _open_source_and_output(spark, location, output)
    tickets = feeds.build_ticket_facts(source.read("ticket_feed"))
    return warehouse.store("fact_fault_tickets", tickets, free_of_copies=True)


def build_fact_engineer_visits(
    spark: SparkSession, location: str, output: str | None = None
) -> DataFrame:
    """Build visit facts from each visit's latest valid device report.

    Invalid reports are written to ``visit_quarantine`` with their payload and rejection reason,
    and never supersede an earlier valid report.
    """
    source, warehouse = _open_source_and_output(spark, location, output)
    parsed = device_reports.parse_reports(source.read("visit_feed"))
    reports = materialize(device_reports.clear_accepted_payloads(parsed))
    warehouse.store(
        VISIT_QUARANTINE, device_reports.get_rejected_reports(reports).distinct()
    )
    visits = latest(device_reports.accepted(reports), ["visit_id"], ["message_id"])
    stored_visits = warehouse.store("fact_engineer_visits", visits, free_of_copies=True)
    release(reports)
    return stored_visits


def derive_sla_breach(spark: SparkSession, location: str) -> DataFrame:
    """Derive completion days and the SLA breach flag for each order message."""
    return feeds.add_derived_order_columns(
        Tables(spark, location).read("order_feed")
    ).select(
        "message_id",
        "order_id",
        "status",
        "sla_target_days",
        "actual_completion_days",
        "sla_breached",
    )


def derive_resolved_date(spark: SparkSession, location: str) -> DataFrame:
    """Derive resolved date keys from reported date and resolution time, ignoring stored values."""
    resolved_date_key = rules.resolved_date_key(
        date_from_key("reported_date_id"), "resolution_time_hours"
    )
    tickets = Tables(spark, location).read(
        "fact_fault_tickets", "ticket_id", "reported_date_id", "resolution_time_hours"
    )
    return tickets.withColumn("resolved_date_id", resolved_date_key)


def ticket_occurrences(spark: SparkSession, location: str) -> DataFrame:
    """Number each customer's tickets in ticket number order, excluding null customer IDs."""
    tickets = (
        Tables(spark, location).read_once("fact_fault_tickets", "customer_id").dropna()
    )
    return _numbered(tickets, occurrence_number=[]).select(
        *tickets.columns, "occurrence_number"
    )


def flag_repeat_faults(spark: SparkSession, location: str) -> DataFrame:
    """Number each customer's tickets by ticket number and by date, flagging all but the first.

    The two orderings differ because some tickets are entered late. Null dates sort last in the
    date ordering. Tickets without a customer get null row numbers and are not flagged as repeats.
    """
    date_col = "reported_date_id"
    tickets = Tables(spark, location).read_once(
        "fact_fault_tickets", "customer_id", date_col
    )
    return _numbered(
        tickets, by_number=[], by_date=[isnull(date_col), col(date_col)]
    ).select(
        "ticket_id",
        "customer_id",
        col("by_number").alias("occurrence_number"),
        is_true(col("by_number") > 1).alias("is_repeat"),
        col("by_date").alias("occurrence_by_date"),
        is_true(col("by_date") > 1).alias("is_repeat_by_date"),
    )


def _numbered(tickets: DataFrame, **orders: list[Column]) -> DataFrame:
    """Add a per-customer row number for each sort order, breaking ties by ticket number."""
    bucket_id = integer_divide("ticket_no", TICKETS_PER_BUCKET)
    buckets = {
        name: struct(*sort_cols, bucket_id) for name, sort_cols in orders.items()
    }
    tickets = tickets.withColumn("ticket_no", TICKET_KEY.number("ticket_id"))
    return add_bucketed_row_numbers(tickets, "customer_id", buckets, within="ticket_no")
