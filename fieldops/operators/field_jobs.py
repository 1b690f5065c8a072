"""Unify orders and tickets as field jobs and link engineer visits to them."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, when

from fieldops.functions import rules
from fieldops.functions.keys import VISIT_KEY
from fieldops.operators.calendar import inner_join_calendar

JOB_KEY = ["job_kind", "job_id"]

# Sort key that orders a job's visits chronologically.
VISIT_ORDER = ["scheduled_date_id", "visit_no"]


def union_jobs(orders: DataFrame, tickets: DataFrame) -> DataFrame:
    """Union and deduplicate orders and tickets, with common ``job_*`` columns plus their own."""
    orders = orders.withColumn("job_kind", lit("order")).withColumnsRenamed(
        {"order_id": "job_id", "order_type": "job_type", "order_date_id": "job_date_id"}
    )
    tickets = tickets.withColumn("job_kind", lit("ticket")).withColumnsRenamed(
        {
            "ticket_id": "job_id",
            "fault_type": "job_type",
            "reported_date_id": "job_date_id",
        }
    )
    # Deduplicate by key rather than by whole row, so a join on the job key can reuse this shuffle.
    return orders.unionByName(tickets, allowMissingColumns=True).dropDuplicates(JOB_KEY)


def with_job_key(visits: DataFrame) -> DataFrame:
    """Add each visit's job key, using ``order_id`` if present and ``ticket_id`` otherwise."""
    kind = when(col("order_id").isNotNull(), "order").otherwise("ticket")
    return visits.withColumns(
        {"job_kind": kind, "job_id": coalesce("order_id", "ticket_id")}
    )


def prepare_visits_for_ordering(visits: DataFrame, calendar: DataFrame) -> DataFrame:
    """Return visits with exactly one job and a date in the calendar, sortable by ``VISIT_ORDER``."""
    valid_visits = visits.filter(rules.references_one_job("order_id", "ticket_id"))
    dated_visits = inner_join_calendar(valid_visits, calendar, "scheduled_date_id")
    return with_job_key(dated_visits).withColumn(
        "visit_no", VISIT_KEY.number("visit_id")
    )
