"""Streaming jobs over visit reports from engineers' devices."""

from datetime import timedelta
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from fieldops.functions.keys import TICKET_KEY
from fieldops.operators import device_reports
from fieldops.operators.joins import look_up
from fieldops.sources.blocks import number_block, week_block
from fieldops.sources.schemas import FACTS
from fieldops.sources.scratch import cached
from fieldops.streaming.job import FeedJob
from fieldops.streaming.tables import BatchLog

RESPONSE_TARGET = timedelta(hours=72)

_MESSAGE_COLUMNS = "message_id bigint, received_at timestamp_ntz"


class VisitLanding(FeedJob):
    """Ingests each report once: parsed into ``landing``, or into ``quarantine`` with the reason.

    Duplicates of a message share its first arrival time, so deduplication scans only that week.
    """

    @cached_property
    def landing(self) -> BatchLog:
        schema = f"{_MESSAGE_COLUMNS}, {FACTS['fact_engineer_visits'].toDDL()}"
        return self._log("landing", schema, ["message_id"], week_block("received_at"))

    @cached_property
    def quarantine(self) -> BatchLog:
        schema = f"{_MESSAGE_COLUMNS}, verdict string, visit_id string, payload string"
        return self._log(
            "quarantine", schema, ["message_id"], week_block("received_at")
        )

    def source(self) -> DataFrame:
        reports = device_reports.parse_reports(self._feed("visit_feed"))
        return device_reports.clear_accepted_payloads(reports)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df) as reports:
            self.landing.write_unseen(device_reports.accepted(reports), batch_id)
            self.quarantine.write_unseen(
                device_reports.get_rejected_reports(reports), batch_id
            )

    def result(self) -> DataFrame:
        accepted = self.landing.read().withColumn(
            "verdict", lit(device_reports.ACCEPTED)
        )
        return accepted.unionByName(
            self.quarantine.read(), allowMissingColumns=True
        ).select(
            "message_id",
            col("received_at").cast("date").alias("received_date"),
            "verdict",
            "visit_id",
        )


class TicketResponses(FeedJob):
    """Joins tickets to completed-visit reports, regardless of arrival order.

    Both are stored in ``events``, partitioned by ticket number. A ticket's row in ``responses`` is
    recomputed in every batch that contains the ticket or one of its reports.
    """

    @cached_property
    def events(self) -> BatchLog:
        schema = f"ticket_no bigint, reported_at timestamp_ntz, {_MESSAGE_COLUMNS}"
        return self._log(
            "events", schema, ["ticket_no", "message_id"], number_block("ticket_no")
        )

    @cached_property
    def responses(self) -> BatchLog:
        schema = (
            "ticket_no bigint, completed_reports bigint, first_report_at timestamp_ntz, "
            "response_seconds bigint"
        )
        return self._log("responses", schema, ["ticket_no"], number_block("ticket_no"))

    def source(self) -> DataFrame:
        tickets = self._feed("ticket_feed").select("ticket_no", "reported_at").dropna()
        reports = (
            device_reports.parse_reports(self._feed("visit_feed"))
            .withColumn("ticket_no", TICKET_KEY.number("ticket_id"))
            .filter(col("visit_status") == "Completed")
            .filter(col("ticket_id") == TICKET_KEY.text("ticket_no"))
            .select("ticket_no", "message_id", "received_at")
        )
        return tickets.unionByName(reports, allowMissingColumns=True)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        affected_keys = (
            self.events.write(batch_df.distinct(), batch_id)
            .select("ticket_no")
            .distinct()
        )
        events = self.events.near(affected_keys)
        tickets = events.select("ticket_no", "reported_at").dropna()
        tickets = tickets.join(affected_keys, "ticket_no", "semi").distinct()
        reports = events.select("ticket_no", "message_id", "received_at").dropna()

        response_time = col("received_at") - col("reported_at")
        on_time_reports = (
            look_up(reports, tickets, ["ticket_no"], row_id=["message_id"], how="inner")
            .filter(response_time.between(timedelta(0), RESPONSE_TARGET))
            .distinct()
        )
        responses = (
            tickets.unionByName(on_time_reports, allowMissingColumns=True)
            .groupBy("ticket_no")
            .agg(
                count("message_id").alias("completed_reports"),
                F.min("received_at").alias("first_report_at"),
                F.min(response_time).cast("bigint").alias("response_seconds"),
            )
        )
        self.responses.write(responses, batch_id)

    def result(self) -> DataFrame:
        return self.responses.current()


def stream_land_visits(
    spark: SparkSession, location: str, state_dir: str | None = None
) -> DataFrame:
    """Ingest the available device reports and return each message with its validation result."""
    return VisitLanding(spark, location, state_dir).catch_up()


def stream_ticket_first_visit(
    spark: SparkSession, location: str, state_dir: str | None = None
) -> DataFrame:
    """Return whether and when each fault had a completed visit within 72 hours of its report."""
    return TicketResponses(spark, location, state_dir).catch_up()
