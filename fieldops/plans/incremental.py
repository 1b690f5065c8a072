"""Incremental warehouse updates from source system feeds.

A job starts from the tables loaded into ``warehouse`` and reads any missing ones from the source.
After that the source only needs the feeds, in any batching and any order. Jobs are idempotent: an
interruption leaves every table readable, and a rerun neither loses nor duplicates rows. Without a
``warehouse``, a job is a trial run that writes to the cluster's shared working directory.

The first run after a full load partitions each fact table into blocks of ``block_width``
consecutive ids, derived from the table size by default. Later runs rewrite only changed blocks.
"""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    isnull,
    least,
    lit,
    struct,
    when,
)

from fieldops.functions import is_true, integer_divide
from fieldops.functions.keys import CUSTOMER_KEY, ORDER_KEY
from fieldops.operators import device_reports, feeds
from fieldops.operators.calendar import with_calendar
from fieldops.operators.feeds import ORDER_VERSION, ORDER_VERSION_COLUMNS
from fieldops.operators.sequences import latest, running_total
from fieldops.plans.fact_builds import VISIT_QUARANTINE
from fieldops.plans.loads import build_calendar_extension
from fieldops.sources.commits import ROWS, StoredTable
from fieldops.sources.schemas import DIMENSIONS, FACTS
from fieldops.sources.scratch import materialize, release
from fieldops.sources.tables import Tables
from fieldops.sources.upserts import KeyedSection, compute_block_width, newer
from fieldops.upkeep import IncrementalFactTable
from fieldops.warehouse import Warehouse, run_concurrently

_TREND_GROUP = ("month_id", "order_type")
_GROUP_COLUMNS = "month_id bigint, order_type string"
_COUNTS_SCHEMA = f"{_GROUP_COLUMNS}, orders_before bigint, orders_after bigint"
_COUNTED_ORDERS = KeyedSection(
    "counted", f"order_id string, {_GROUP_COLUMNS}", ORDER_KEY
)
_UPDATED_ORDERS = KeyedSection(
    "moved", f"{_COUNTED_ORDERS.columns}, {ORDER_VERSION_COLUMNS}", ORDER_KEY
)

# Each customer's lowest ticket number so far, or 0 if they have a ticket from the full load.
_CUSTOMER_FIRST_TICKETS = KeyedSection(
    "callers",
    "customer_id string, first struct<ticket_no bigint, claimed boolean>",
    CUSTOMER_KEY,
)


def merge_order_feed(
    spark: SparkSession,
    location: str,
    warehouse: str | None = None,
    block_width: int | None = None,
) -> DataFrame:
    """Upsert each order's latest message into the order fact table and return that table.

    ``merge_action`` gives each row's state relative to the last full load: ``inserted``,
    ``updated`` or ``kept``. The stored table keeps its declared schema, and views reflect the merge.
    """
    source = Tables(spark, location)
    orders = IncrementalFactTable(
        Warehouse.for_loading(source, warehouse), "fact_orders"
    )
    orders.prepare(source, block_width)
    _upsert_orders(orders, source.read("order_feed"))

    action = (
        when(isnull("as_loaded"), "inserted").otherwise("updated").alias("merge_action")
    )
    return orders.rows_with(action).fillna("kept", "merge_action")


def apply_feeds_to_warehouse(
    spark: SparkSession,
    location: str,
    warehouse: str | None = None,
    block_width: int | None = None,
) -> DataFrame:
    """Run the nightly update of the calendar and the three fact tables from the available feeds.

    A ticket flagged as a repeat counts as one only if its customer has a lower-numbered ticket or
    one from the full load. Invalid device reports are deduplicated into ``visit_quarantine``.
    Returns monthly row counts per fact table: total, from a feed, and breached, repeated or missed.
    """
    source = Tables(spark, location)
    target = Warehouse.for_loading(source, warehouse)
    feed_handlers = {
        "fact_orders": ("order_feed", _upsert_orders),
        "fact_fault_tickets": ("ticket_feed", _upsert_tickets),
        "fact_engineer_visits": ("visit_feed", _upsert_visits),
    }
    if not any(source.has(feed) for feed, _ in feed_handlers.values()):
        raise FileNotFoundError(f"{location} has none of the feeds.")

    def update_fact_table(table: str) -> None:
        fact, (feed, upsert) = IncrementalFactTable(target, table), feed_handlers[table]
        fact.prepare(source, block_width)
        if source.has(feed):
            upsert(fact, source.read(feed))

    missing_dimensions = [name for name in DIMENSIONS if not target.has(name)]
    run_concurrently(
        spark, lambda name: target.store(name, source.read(name)), missing_dimensions
    )
    if source.has("order_feed"):
        target.extend(
            "dim_date", build_calendar_extension(target.read("dim_date"), source)
        )
    run_concurrently(spark, update_fact_table, FACTS)
    target.publish_views()
    return _count_rows_by_month(target)


def refresh_order_trend_incrementally(
    spark: SparkSession,
    location: str,
    warehouse: str | None = None,
    block_width: int | None = None,
) -> DataFrame:
    """Incrementally refresh the monthly counts in ``order_trend`` from changed orders.

    History is backfilled once after each full load of the warehouse's orders. After that, a changed
    order is subtracted from its previous group and added to its new one. The counts and the applied
    changes are committed atomically, so the refresh is idempotent.
    """
    source = Tables(spark, location)
    target = Warehouse(spark, warehouse)
    orders = IncrementalFactTable(target, "fact_orders")
    trend = target.stored("order_trend")
    if not trend.exists or trend.notes["load"] != orders.load:
        trend = _backfill_trend(trend, orders, source, block_width)

    incoming = materialize(
        _with_month(feeds.build_order_facts(source.read("order_feed")))
    )
    updates = materialize(
        newer(
            incoming,
            _UPDATED_ORDERS.matching(trend, incoming),
            "order_id",
            ORDER_VERSION,
        )
    )
    if not updates.isEmpty():
        previous_updates = updates.dropna(subset="known").select("known.*")
        original_rows = _COUNTED_ORDERS.matching(trend, updates.filter(isnull("known")))
        superseded = original_rows.unionByName(previous_updates.drop(*ORDER_VERSION))
        counts = _apply_count_deltas(
            trend.read(_COUNTS_SCHEMA), superseded, joined=updates
        )
        _UPDATED_ORDERS.upsert(trend.stage(counts), updates).commit()
    release(incoming, updates)
    return target.read("order_trend")


def _upsert_orders(orders: IncrementalFactTable, messages: DataFrame) -> None:
    orders.apply(feeds.build_order_facts(messages))


def _upsert_tickets(tickets: IncrementalFactTable, reports: DataFrame) -> None:
    """Upsert ticket reports and track each customer's first ticket.

    A late-arriving ticket with a lower number supersedes the customer's previous first ticket,
    which then counts as a repeat if it was reported as one.
    """
    if _CUSTOMER_FIRST_TICKETS.name not in tickets.table.slots:
        seed = tickets.as_loaded().select("customer_id").dropna().distinct()
        seed = seed.withColumn(
            "first", expr("struct(0L AS ticket_no, false AS claimed)")
        )
        tickets.table = _CUSTOMER_FIRST_TICKETS.stage(tickets.table, seed).commit()

    ticket_struct = struct("ticket_no", is_true("seen_before").alias("claimed"))
    batch_state = reports.dropna(subset="customer_id").groupBy("customer_id")
    batch_state = materialize(batch_state.agg(F.min(ticket_struct).alias("arrived")))
    stored_state = _CUSTOMER_FIRST_TICKETS.matching(tickets.table, batch_state).toDF(
        "customer_id", "known"
    )
    merged_state = materialize(
        batch_state.join(stored_state, "customer_id", "left").withColumn(
            "first", least("arrived", "known")
        )
    )
    first_tickets = merged_state.select(
        "customer_id", col("first.ticket_no").alias("first_ticket_no")
    )
    superseded = merged_state.filter("known.claimed AND first < known").select(
        "known.ticket_no"
    )
    new_repeats = tickets.matching(feeds.with_ticket_id(superseded))

    state_updates = merged_state.filter("first IS DISTINCT FROM known")
    tickets.table = _CUSTOMER_FIRST_TICKETS.upsert(tickets.table, state_updates)
    incoming = feeds.build_ticket_facts(reports, first_tickets)
    ticket_updates = incoming.union(new_repeats.withColumn("repeat_fault", lit(True)))
    tickets.apply(latest(ticket_updates, ["ticket_id"], ["repeat_fault"]))
    release(batch_state, merged_state)


def _upsert_visits(visits: IncrementalFactTable, messages: DataFrame) -> None:
    parsed = device_reports.parse_reports(messages)
    reports = materialize(device_reports.clear_accepted_payloads(parsed))
    _quarantine(
        visits.warehouse, device_reports.get_rejected_reports(reports).distinct()
    )
    visits.apply(latest(device_reports.accepted(reports), ["visit_id"], ["message_id"]))
    release(reports)


def _quarantine(target: Warehouse, rejected: DataFrame) -> None:
    section = KeyedSection(ROWS, rejected.schema.toDDL())
    table = target.stored(VISIT_QUARANTINE)
    if "block_width" in table.notes:
        section.upsert(table, rejected).commit()
        return
    if target.has(VISIT_QUARANTINE):
        rejected = rejected.unionByName(target.read(VISIT_QUARANTINE)).distinct()
    block_width = target.stored("fact_engineer_visits").notes["block_width"]
    section.stage(table.noting(block_width=block_width), rejected).commit()


def _count_rows_by_month(warehouse: Warehouse) -> DataFrame:
    fact_specs = {
        "fact_orders": ("order_date_id", col("sla_breached")),
        "fact_fault_tickets": ("reported_date_id", col("repeat_fault")),
        "fact_engineer_visits": ("scheduled_date_id", col("visit_status") == "Missed"),
    }

    def count_fact_rows(table: str) -> DataFrame:
        fact, (date_col, is_flagged) = (
            IncrementalFactTable(warehouse, table),
            fact_specs[table],
        )
        rows = fact.rows_with(lit(True).alias("fed"))
        return (
            with_calendar(rows, warehouse.read("dim_date"), date_col, "year", "month")
            .groupBy(lit(table).alias("table_name"), "year", "month")
            .agg(
                count("*").alias("total_rows"),
                count("fed").alias("feed_rows"),
                count_if(is_flagged).alias("flagged_rows"),
            )
        )

    return reduce(DataFrame.union, map(count_fact_rows, fact_specs))


def _with_month(orders: DataFrame) -> DataFrame:
    version_cols = (name for name in ORDER_VERSION if name in orders.columns)
    month = integer_divide("order_date_id", 100).alias("month_id")
    return orders.select("order_id", month, "order_type", *version_cols)


def _backfill_trend(
    trend: StoredTable,
    orders: IncrementalFactTable,
    source: Tables,
    block_width: int | None,
) -> StoredTable:
    """Backfill the trend from the last full load of orders and any orders merged since."""
    is_loaded = orders.warehouse.has("fact_orders")
    loaded_orders = orders.as_loaded() if is_loaded else source.read_once("fact_orders")
    row_count = (orders.warehouse if is_loaded else source).read("fact_orders").count()
    trend = trend.noting(
        block_width=block_width or compute_block_width(row_count), load=orders.load
    )
    trend = _COUNTED_ORDERS.stage(trend, _with_month(loaded_orders))
    trend = _UPDATED_ORDERS.stage(trend, _with_month(orders.fed_rows()))

    counted_orders = _COUNTED_ORDERS.read(trend)
    updates = _UPDATED_ORDERS.read(trend)
    initial_counts = counted_orders.groupBy(*_TREND_GROUP).agg(
        count("*").alias("orders_before"), count("*").alias("orders_after")
    )
    superseded = _COUNTED_ORDERS.matching(trend, updates)
    return trend.stage(
        _apply_count_deltas(initial_counts, superseded, joined=updates)
    ).commit()


def _apply_count_deltas(
    counts: DataFrame, removed: DataFrame, joined: DataFrame
) -> DataFrame:
    """Subtract ``removed`` orders from their group counts and add ``joined`` orders to theirs."""
    return (
        counts.union(removed.select(*_TREND_GROUP, lit(0), lit(-1)))
        .union(joined.select(*_TREND_GROUP, lit(0), lit(1)))
        .groupBy(*_TREND_GROUP)
        .agg(*(F.sum(name).alias(name) for name in ("orders_before", "orders_after")))
        .filter("orders_before > 0 OR orders_after > 0")
        .withColumn(
            "running_total", running_total("orders_after", ["order_type"], ["month_id"])
        )
    )
