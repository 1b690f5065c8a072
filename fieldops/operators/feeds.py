"""Transform source system messages into order and ticket fact rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from fieldops.functions import is_true, rules
from fieldops.functions.dates import date_key
from fieldops.functions.keys import TICKET_KEY
from fieldops.operators.joins import look_up
from fieldops.operators.sequences import latest
from fieldops.sources.schemas import FACTS

# Sort key that determines an order's latest state. Arrival time cannot be used because messages
# can arrive out of order.
ORDER_VERSION = ("changed_at", "message_id")
ORDER_VERSION_COLUMNS = "changed_at timestamp_ntz, message_id bigint"


def add_derived_order_columns(messages: DataFrame) -> DataFrame:
    """Add the order fact's derived columns to order messages."""
    return messages.withColumns(
        {
            "order_date_id": date_key("order_date"),
            "actual_completion_days": rules.completion_days("status", "elapsed_days"),
            "sla_breached": rules.sla_breached(
                "status", "elapsed_days", "sla_target_days"
            ),
        }
    )


def build_order_facts(messages: DataFrame) -> DataFrame:
    """Build one fact row per order from its latest message, with the version columns appended."""
    latest_df = latest(messages, ["order_id"], ORDER_VERSION)
    return add_derived_order_columns(latest_df).select(
        *FACTS["fact_orders"].names, *ORDER_VERSION
    )


def with_repeat_flag(
    tickets: DataFrame, flag_col: str, first_tickets: DataFrame | None = None
) -> DataFrame:
    """Add ``repeat_fault``: ``flag_col`` is true and ``ticket_no`` is not the customer's lowest.

    Pass ``first_tickets``, with each customer's ``first_ticket_no``, when ``tickets`` is not the
    full history. A ticket without a customer is never a repeat.
    """
    num_customers = 0 if first_tickets is None else first_tickets.count()
    if first_tickets is None:
        first_tickets = tickets.groupBy("customer_id").agg(
            F.min("ticket_no").alias("first_ticket_no")
        )
    is_repeat = is_true(col(flag_col) & (col("ticket_no") > col("first_ticket_no")))
    return (
        look_up(
            tickets,
            first_tickets,
            ["customer_id"],
            row_id=["ticket_no"],
            table_rows=num_customers,
        )
        .withColumn("repeat_fault", is_repeat)
        .drop("first_ticket_no")
    )


def with_ticket_id(tickets: DataFrame) -> DataFrame:
    return tickets.withColumn("ticket_id", TICKET_KEY.text("ticket_no"))


def build_ticket_facts(
    reports: DataFrame, first_tickets: DataFrame | None = None
) -> DataFrame:
    """Build one ticket fact row per fault report, deduplicating redelivered reports."""
    reported_date = col("reported_at").cast("date")
    return (
        with_ticket_id(
            with_repeat_flag(reports.distinct(), "seen_before", first_tickets)
        )
        .withColumns(
            {
                "reported_date_id": date_key(reported_date),
                "resolved_date_id": rules.resolved_date_key(
                    reported_date, "resolution_time_hours"
                ),
            }
        )
        .select(FACTS["fact_fault_tickets"].names)
    )
