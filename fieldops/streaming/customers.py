"""Streaming job that counts faults per customer so the fault desk can identify repeat callers."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct

from fieldops.functions import is_true
from fieldops.functions.keys import CUSTOMER_KEY
from fieldops.functions.measures import total
from fieldops.sources.blocks import number_block
from fieldops.streaming.job import FeedJob
from fieldops.streaming.tables import BatchLog


class CustomerFaultCounter(FeedJob):
    """Maintains per-customer ``counts``, seeded from the warehouse's tickets in the first batch.

    A customer's first ticket cannot be a repeat, but a lower-numbered ticket may arrive late. All
    claimed repeats are therefore counted, and the lowest ticket so far is excluded at read time.
    """

    @cached_property
    def tickets(self) -> BatchLog:
        schema = "ticket_no bigint, customer_id string, fault_type string, seen_before boolean"
        return self._log("tickets", schema, ["ticket_no"], number_block("ticket_no"))

    @cached_property
    def counts(self) -> BatchLog:
        schema = """
            customer_id string, stored_faults bigint, new_faults bigint, claimed_repeats bigint,
            first struct<ticket_no bigint, seen_before boolean>,
            last struct<ticket_no bigint, fault_type string>
        """
        block = number_block(CUSTOMER_KEY.number("customer_id"))
        return self._log("counts", schema, ["customer_id"], block)

    def source(self) -> DataFrame:
        tickets = self._feed("ticket_feed").dropna(subset="customer_id")
        return tickets.select("ticket_no", "customer_id", "fault_type", "seen_before")

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        deltas = self.tickets.write_unseen(batch_df, batch_id).select(
            "customer_id",
            lit(1).alias("new_faults"),
            col("seen_before").cast("int").alias("claimed_repeats"),
            struct("ticket_no", "seen_before").alias("first"),
            struct("ticket_no", "fault_type").alias("last"),
        )
        counts = (
            deltas.unionByName(
                self._counts_so_far(deltas, batch_id), allowMissingColumns=True
            )
            .groupBy("customer_id")
            .agg(
                *(
                    total(n).alias(n)
                    for n in ("stored_faults", "new_faults", "claimed_repeats")
                ),
                F.min("first").alias("first"),
                F.max("last").alias("last"),
            )
        )
        self.counts.write(counts, batch_id)

    def _counts_so_far(self, deltas: DataFrame, batch_id: int) -> DataFrame:
        if batch_id == 0:
            stored_tickets = self.tables.read_once(
                "fact_fault_tickets", "customer_id"
            ).dropna()
            return stored_tickets.groupBy("customer_id").agg(
                count("*").alias("stored_faults")
            )
        customers = deltas.select("customer_id").distinct()
        versions = self.counts.before(batch_id, near=deltas).join(
            customers, "customer_id", "semi"
        )
        return self.counts.current(versions)

    def result(self) -> DataFrame:
        first_claims_repeat = is_true(
            (col("stored_faults") == 0) & col("first.seen_before")
        )
        return self.counts.current(
            self.counts.read().filter(col("new_faults") > 0)
        ).select(
            "customer_id",
            "stored_faults",
            "new_faults",
            (col("claimed_repeats") - first_claims_repeat.cast("int")).alias(
                "new_repeats"
            ),
            col("last.ticket_no").alias("last_ticket_no"),
            col("last.fault_type").alias("last_fault_type"),
        )


def stream_customer_fault_counter(
    spark: SparkSession, location: str, state_dir: str | None = None
) -> DataFrame:
    """Count stored faults, new faults and new repeats for each customer in the ticket feed."""
    return CustomerFaultCounter(spark, location, state_dir).catch_up()
