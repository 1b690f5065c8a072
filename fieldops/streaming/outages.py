"""Streaming jobs that detect exchange incidents from bursts of fault reports.

Both jobs use two-hour time buckets (the ``cell`` column). Each batch joins on exchange and bucket
to load the stored tickets around its new ones, and re-aggregates only those.
"""

from datetime import timedelta
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    isnotnull,
    lit,
    sequence,
    struct,
    when,
    window,
)

from fieldops.functions import ColumnOrName, to_column, is_true, integer_divide
from fieldops.functions.keys import CUSTOMER_KEY
from fieldops.functions.measures import total
from fieldops.operators.joins import look_up
from fieldops.sources.blocks import (
    MAX_BLOCKS,
    collect_block_ids,
    number_block,
    week_block,
)
from fieldops.sources.scratch import cached
from fieldops.streaming.job import FeedJob
from fieldops.streaming.tables import BATCH, BatchLog

ALERT_WINDOW = timedelta(hours=1)
ALERT_SLIDE = timedelta(minutes=15)
ALERT_MIN_CUSTOMERS = 3

OUTAGE_MAX_GAP = timedelta(hours=2)
OUTAGE_MIN_TICKETS = 3


class _ExchangeTicketJob(FeedJob):
    """Stores deduplicated ``tickets``, partitioned by report week, for re-aggregation."""

    @cached_property
    def tickets(self) -> BatchLog:
        schema = "ticket_no bigint, exchange_id string, reported_at timestamp_ntz, customer_id string"
        return self._log("tickets", schema, ["ticket_no"], week_block("reported_at"))

    def source(self) -> DataFrame:
        valid_tickets = self._feed("ticket_feed").dropna(
            subset=["exchange_id", "reported_at"]
        )
        return valid_tickets.select(
            "ticket_no", "exchange_id", "reported_at", "customer_id"
        )

    def _tickets_in(self, buckets: DataFrame) -> DataFrame:
        """Return the stored tickets in distinct ``buckets``, joined with their bucket's columns."""
        candidates = self.tickets.near(buckets.withColumnRenamed("cell", "reported_at"))
        return _filter_to_time_buckets(candidates, buckets)


class FaultAlerts(_ExchangeTicketJob):
    """Recomputes each sliding window that contains a new ticket and upserts into ``alerts``."""

    _WINDOW = ("exchange_id", "window_start", "window_end")

    @cached_property
    def alerts(self) -> BatchLog:
        schema = (
            "exchange_id string, window_start timestamp_ntz, window_end timestamp_ntz, "
            "region string, tickets bigint, customers bigint"
        )
        return self._log("alerts", schema, self._WINDOW, week_block("window_start"))

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        new_tickets = self.tickets.write_unseen(batch_df, batch_id)
        bucket_col = _explode_time_buckets(
            col("reported_at") - ALERT_WINDOW, col("reported_at") + ALERT_WINDOW
        )
        with cached(
            new_tickets.select("exchange_id", bucket_col).distinct()
        ) as buckets:
            alerts = (
                _assign_windows(self._tickets_in(buckets))
                .groupBy(*self._WINDOW)
                .agg(
                    count("*").alias("tickets"),
                    count_distinct("customer_id").alias("customers"),
                    bool_or(col(BATCH) == batch_id).alias("has_new_ticket"),
                )
                .filter("has_new_ticket")
                .filter(col("customers") >= ALERT_MIN_CUSTOMERS)
                .join(self.tables.read("dim_exchanges"), "exchange_id", "left")
            )
            self.alerts.write(alerts, batch_id)

    def result(self) -> DataFrame:
        return self.alerts.current()


def _assign_windows(tickets: DataFrame) -> DataFrame:
    duration, slide = (
        f"{interval.seconds} seconds" for interval in (ALERT_WINDOW, ALERT_SLIDE)
    )
    windowed = tickets.withColumn("window", window("reported_at", duration, slide))
    bounds = {"window_start": col("window.start"), "window_end": col("window.end")}
    return windowed.withColumns(bounds).drop("window")


class OutageSessions(_ExchangeTicketJob):
    """Sessionizes tickets into ``sessions``; sessions with enough tickets are outages.

    The bucket width equals the maximum session gap, so an exchange's tickets in one bucket always
    share a session. Sessions are therefore merged from at most twelve buckets a day, regardless of
    ticket volume. An extended or merged session is deleted with a tombstone (null counts).

    Sessions are never recomputed from scratch. Ticket counts are additive, and ``callers`` stores
    a report for each customer in a session, used to check whether a customer is already counted.
    When sessions merge, only the tickets of the smaller ones are read.
    """

    _SPAN = ("exchange_id", "first_reported_at", "last_reported_at")

    @cached_property
    def sessions(self) -> BatchLog:
        schema = (
            "exchange_id string, first_reported_at timestamp_ntz, last_reported_at timestamp_ntz, "
            "tickets bigint, customers bigint, first_ticket_no bigint"
        )
        block = week_block("last_reported_at")
        return self._log(
            "sessions", schema, self._SPAN, block, withdrawn="tickets IS NULL"
        )

    @cached_property
    def callers(self) -> BatchLog:
        key = ["customer_id", "exchange_id", "reported_at"]
        schema = "customer_id string, exchange_id string, reported_at timestamp_ntz, start timestamp_ntz"
        return self._log(
            "callers", schema, key, number_block(CUSTOMER_KEY.number("customer_id"))
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        new_tickets = self.tickets.write_unseen(batch_df, batch_id)
        new_intervals = new_tickets.groupBy(
            "exchange_id", _time_bucket_start("reported_at").alias("cell")
        ).agg(
            *_report_time_bounds(),
            count("*").alias("tickets"),
            F.min("ticket_no").alias("first_ticket_no"),
        )
        intervals = new_intervals.unionByName(
            self._sessions_in_reach(new_tickets, batch_id), allowMissingColumns=True
        )
        with cached(
            _merge_intervals(intervals.withColumn("is_new", isnotnull("cell")))
        ) as merged:
            new_callers = self.callers.write(
                self._newcomers(new_tickets, merged, batch_id), batch_id
            )
            old_start = col("first_reported_at")
            old_end = col("last_reported_at")
            bounds_changed = (old_start != col("start")) | (old_end != col("end"))
            tombstones = merged.filter(~col("is_new") & bounds_changed).select(
                *self._SPAN
            )
            updates = _aggregate_sessions(merged, new_callers)
            self.sessions.write(
                updates.unionByName(tombstones, allowMissingColumns=True), batch_id
            )

    def _sessions_in_reach(self, new_tickets: DataFrame, batch_id: int) -> DataFrame:
        """Return sessions at the same exchanges that end late enough to merge with a new ticket."""
        blocks = collect_block_ids(
            new_tickets, week_block(col("reported_at") - OUTAGE_MAX_GAP)
        )
        recent = self.sessions.read(range(min(blocks, default=MAX_BLOCKS), MAX_BLOCKS))
        exchanges = new_tickets.select("exchange_id").distinct()
        versions = recent.filter(col(BATCH) < batch_id).join(
            exchanges, "exchange_id", "semi"
        )
        return self.sessions.current(versions)

    def _newcomers(
        self, new_tickets: DataFrame, merged: DataFrame, batch_id: int
    ) -> DataFrame:
        """Return one report per customer in a changed session but not in its ``largest`` part."""
        session_cols = ["exchange_id", "start", "largest"]
        smaller_sessions = merged.filter(~col("is_new") & ~col("is_largest"))
        buckets = smaller_sessions.select(
            *session_cols,
            _explode_time_buckets("first_reported_at", "last_reported_at"),
        )
        candidates = (
            _filter_to_time_buckets(
                new_tickets, merged.filter("is_new").select(*session_cols, "cell")
            )
            .unionByName(self._tickets_in(buckets))
            .dropna(subset="customer_id")
            .groupBy("customer_id", *session_cols)
            .agg(F.min("reported_at").alias("reported_at"))
        )
        join_keys = ["customer_id", "exchange_id"]
        already_counted = (
            self.callers.before(batch_id, near=candidates)
            .select(*join_keys, "reported_at")
            .join(candidates.drop("reported_at"), join_keys)
            .filter(
                "reported_at BETWEEN largest.first_reported_at AND largest.last_reported_at"
            )
        )
        return candidates.join(already_counted, [*join_keys, "start"], "anti")

    def result(self) -> DataFrame:
        return self.sessions.current().filter(col("tickets") >= OUTAGE_MIN_TICKETS)


def _filter_to_time_buckets(tickets: DataFrame, buckets: DataFrame) -> DataFrame:
    bucketed = tickets.withColumn("cell", _time_bucket_start("reported_at"))
    return look_up(
        bucketed, buckets, ["exchange_id", "cell"], row_id=["ticket_no"], how="inner"
    )


def _report_time_bounds() -> list[Column]:
    return [
        F.min("reported_at").alias("first_reported_at"),
        F.max("reported_at").alias("last_reported_at"),
    ]


def _time_bucket_start(timestamp: ColumnOrName) -> Column:
    """Round a timestamp down to the start of its time bucket."""
    midnight = to_column(timestamp).cast("date").cast("timestamp_ntz")
    seconds = (to_column(timestamp) - midnight).cast("bigint")
    return midnight + lit(OUTAGE_MAX_GAP) * integer_divide(
        seconds, OUTAGE_MAX_GAP.seconds
    )


def _explode_time_buckets(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Generate one row per time bucket (``cell``) from ``start`` to ``end``, inclusive."""
    return explode(
        sequence(
            _time_bucket_start(start), _time_bucket_start(end), lit(OUTAGE_MAX_GAP)
        )
    ).alias("cell")


def _merge_intervals(intervals: DataFrame) -> DataFrame:
    """Add the session ``start`` and ``end`` to each interval; keep sessions with a new interval."""
    exchange_window = Window.partitionBy("exchange_id").orderBy(
        "first_reported_at", "is_new"
    )
    prev_max_end = F.max("last_reported_at").over(
        exchange_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    session_window = Window.partitionBy("exchange_id", "session_no")
    stored_session = when(
        ~col("is_new"), struct("tickets", "first_reported_at", "last_reported_at")
    )
    return (
        intervals.withColumn(
            "after_gap", col("first_reported_at") - prev_max_end > OUTAGE_MAX_GAP
        )
        .withColumn("session_no", count_if("after_gap").over(exchange_window))
        .withColumns(
            {
                "start": F.min("first_reported_at").over(session_window),
                "end": F.max("last_reported_at").over(session_window),
                "changed": bool_or("is_new").over(session_window),
                "largest": F.max(stored_session).over(session_window),
            }
        )
        .filter("changed")
        .withColumn("is_largest", is_true(stored_session == col("largest")))
    )


def _aggregate_sessions(merged: DataFrame, new_callers: DataFrame) -> DataFrame:
    """Aggregate each changed session, adding new callers to its largest part's customer count."""
    intervals = merged.withColumn(
        "customers", when(col("is_largest"), col("customers"))
    )
    customer_deltas = new_callers.select(
        "exchange_id", "start", lit(1).alias("customers")
    )
    return (
        intervals.unionByName(customer_deltas, allowMissingColumns=True)
        .groupBy("exchange_id", col("start").alias("first_reported_at"))
        .agg(
            F.max("end").alias("last_reported_at"),
            total("tickets").alias("tickets"),
            total("customers").alias("customers"),
            F.min("first_ticket_no").alias("first_ticket_no"),
        )
    )


def stream_exchange_fault_alerts(
    spark: SparkSession, location: str, state_dir: str | None = None
) -> DataFrame:
    """Return one-hour sliding windows with faults from three or more customers of an exchange."""
    return FaultAlerts(spark, location, state_dir).catch_up()


def stream_outage_sessions(
    spark: SparkSession, location: str, state_dir: str | None = None
) -> DataFrame:
    """Return outages: three or more tickets at an exchange with gaps of at most two hours."""
    return OutageSessions(spark, location, state_dir).catch_up()
