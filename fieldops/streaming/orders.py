"""Streaming jobs over the order feed."""

from datetime import date
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    lit,
    pmod,
    posexplode,
    struct,
    try_add,
    try_subtract,
    unix_date,
    when,
)
from pyspark.sql.types import StructType

from fieldops.functions import is_true
from fieldops.functions.dates import days_between
from fieldops.functions.keys import ORDER_KEY
from fieldops.operators import semantic
from fieldops.operators.feeds import (
    ORDER_VERSION,
    ORDER_VERSION_COLUMNS,
    build_order_facts,
)
from fieldops.operators.joins import look_up
from fieldops.operators.sequences import latest
from fieldops.sources.blocks import MAX_BLOCKS, number_block
from fieldops.streaming.job import FeedJob
from fieldops.streaming.tables import BatchLog, SnapshotTable


class _OrderStateJob(FeedJob):
    """Logs each order state transition to ``changes``, with its before and after images."""

    state_columns: str

    @cached_property
    def _state_schema(self) -> StructType:
        return StructType.fromDDL(f"{ORDER_VERSION_COLUMNS}, {self.state_columns}")

    @cached_property
    def changes(self) -> BatchLog:
        state_type = self._state_schema.simpleString()
        return self._order_log("changes", f"before {state_type}, after {state_type}")

    def _order_log(
        self, name: str, schema: str, tombstone_expr: str = "false"
    ) -> BatchLog:
        block = number_block(ORDER_KEY.number("order_id"))
        return self._log(
            name, f"order_id string, {schema}", ["order_id"], block, tombstone_expr
        )

    def _record_changes(self, states: DataFrame, batch_id: int) -> DataFrame:
        """Log and return states newer than the stored version. Expects one state per order."""
        incoming = states.select(
            "order_id", struct(*self._state_schema.names).alias("after")
        )
        history = self.changes.before(batch_id, near=incoming).join(
            incoming, "order_id", "semi"
        )
        existing = self.changes.current(history.drop("before")).withColumnRenamed(
            "after", "before"
        )
        old_version, new_version = (
            struct(*(f"{state_col}.{name}" for name in ORDER_VERSION))
            for state_col in ("before", "after")
        )
        is_newer = col("before").isNull() | (new_version > old_version)
        return self.changes.write(
            incoming.join(existing, "order_id", "left").filter(is_newer), batch_id
        )


class SlaCompliance(_OrderStateJob):
    """Updates ``summary`` incrementally by retracting an order's old state and adding its new one.

    The region is stored with the state, so an order is retracted from the group it was counted in
    even if its customer has since moved.
    """

    state_columns = (
        "region string, order_type string, status string, sla_breached boolean"
    )
    _GROUP = ("region", "order_type")

    @cached_property
    def summary(self) -> SnapshotTable:
        measures_ddl = ", ".join(f"{name} bigint" for name in semantic.order_measures())
        return self._snapshots(
            "summary", f"region string, order_type string, {measures_ddl}"
        )

    def source(self) -> DataFrame:
        return self._feed("order_feed")

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        regions = self.tables.read("dim_customers", "customer_id", "region")
        states = look_up(
            build_order_facts(batch_df), regions, ["customer_id"], row_id=["order_id"]
        )
        changes = self._record_changes(states, batch_id)
        measure_cols = list(semantic.order_measures())

        def compute_deltas(state_col: str, sign: int) -> DataFrame:
            orders = changes.dropna(subset=state_col).select(
                "order_id", f"{state_col}.*"
            )
            aggregated = semantic.aggregate_order_measures(orders, *self._GROUP)
            return aggregated.withColumns(
                {name: col(name) * sign for name in measure_cols}
            )

        summary = (
            self.summary.after(batch_id - 1)
            .unionByName(compute_deltas("before", -1))
            .unionByName(compute_deltas("after", 1))
            .groupBy(*self._GROUP)
            .agg(*(F.sum(name).alias(name) for name in measure_cols))
            .filter(col("total_orders") > 0)
        )
        self.summary.write(summary, batch_id)

    def result(self) -> DataFrame:
        return semantic.compute_sla_rates(self.summary.newest())


class OverdueOrders(_OrderStateJob):
    """Maintains the ``overdue`` table, using the date of the feed's latest change as today.

    Each batch re-evaluates the orders it changes. Pending orders that are not yet overdue are
    stored in ``pending``, partitioned by deadline, so a new day reads only the orders due then.
    """

    _LISTED = "engineer_id string, order_date date, sla_target_days bigint"
    state_columns = f"status string, {_LISTED}"

    @cached_property
    def clock(self) -> SnapshotTable:
        return self._snapshots("clock", "today date")

    @cached_property
    def overdue(self) -> BatchLog:
        return self._order_log(
            "overdue", f"{self._LISTED}, listed boolean", "NOT listed"
        )

    @cached_property
    def pending(self) -> BatchLog:
        schema = f"order_id string, late_from bigint, {self._LISTED}, waiting boolean"
        block = pmod("late_from", MAX_BLOCKS).cast("int")
        return self._log(
            "pending", schema, ["order_id", "late_from"], block, "NOT waiting"
        )

    def source(self) -> DataFrame:
        return self._feed("order_feed").select("order_id", *self._state_schema.names)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        changes = self._record_changes(
            latest(batch_df, ["order_id"], ORDER_VERSION), batch_id
        )
        prev_clock = self.clock.after(batch_id - 1)
        dates = prev_clock.union(changes.select(col("after.changed_at").cast("date")))
        prev_date = _get_clock_date(prev_clock)
        today = _get_clock_date(
            self.clock.write(dates.agg(F.max("today").alias("today")), batch_id)
        )

        self.pending.write(_build_pending_updates(changes, prev_date, today), batch_id)
        updates = changes.filter(
            _is_overdue("after", today) | _is_overdue("before", prev_date)
        )
        overdue_flag = _is_overdue("after", today).alias("listed")
        updates = updates.select("order_id", "after.*", overdue_flag)
        if prev_date is not None and today > prev_date:
            newly_overdue = self._fallen_due(prev_date, today)
            updates = updates.unionByName(newly_overdue, allowMissingColumns=True)
        self.overdue.write(updates, batch_id)

    def _fallen_due(self, prev_date: date, today: date) -> DataFrame:
        """Return pending orders that became overdue since ``prev_date`` without a new message."""
        prev_day, current_day = (
            (day - date(1970, 1, 1)).days for day in (prev_date, today)
        )
        blocks = {
            day % MAX_BLOCKS
            for day in range(prev_day + 1, current_day + 1)[:MAX_BLOCKS]
        }
        due = self.pending.read(blocks).filter(
            col("late_from").between(prev_day + 1, current_day)
        )
        return self.pending.current(due).withColumn("listed", lit(True))

    def result(self) -> DataFrame:
        age_days = days_between("order_date", self.clock.newest().scalar())
        return (
            self.overdue.current()
            .drop("listed")
            .withColumn("days_overdue", try_subtract(age_days, "sla_target_days"))
        )


def _get_clock_date(clock: DataFrame) -> date | None:
    row = clock.first()
    return row.today if row else None


def _is_overdue(state_col: str, as_of: date | None) -> Column:
    order = col(state_col)
    age_days = days_between(order["order_date"], lit(as_of).cast("date"))
    return is_true(
        (order["status"] == "Pending") & (age_days > order["sla_target_days"])
    )


def _build_pending_updates(
    changes: DataFrame, prev_date: date | None, today: date | None
) -> DataFrame:
    """Build the upserts and tombstones that apply ``changes`` to the ``pending`` table."""

    def get_first_overdue_day(state_col: str, as_of: date | None) -> Column:
        order = col(state_col)
        epoch_day = try_add(
            unix_date(order["order_date"]) + 1, order["sla_target_days"]
        )
        return when(
            (order["status"] == "Pending") & ~_is_overdue(state_col, as_of), epoch_day
        )

    old_day = get_first_overdue_day("before", prev_date)
    new_day = get_first_overdue_day("after", today)
    days = array(when(~old_day.eqNullSafe(new_day), old_day), new_day)
    return (
        changes.select(
            "order_id", "after.*", posexplode(days).alias("waiting", "late_from")
        )
        .dropna(subset="late_from")
        .withColumn("waiting", col("waiting") == 1)
    )


def stream_sla_compliance(
    spark: SparkSession, location: str, state_dir: str | None = None
) -> DataFrame:
    """Return SLA metrics by region and order type, based on each order's latest state."""
    return SlaCompliance(spark, location, state_dir).catch_up()


def stream_overdue_orders(
    spark: SparkSession, location: str, state_dir: str | None = None
) -> DataFrame:
    """Return pending orders past their SLA deadline, with the number of days overdue."""
    return OverdueOrders(spark, location, state_dir).catch_up()
