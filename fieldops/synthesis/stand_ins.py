"""Jobs that generate synthetic replacements for a source warehouse's tables or columns.

A synthetic table matches the source table's row count but copies none of its values. Synthetic
facts reference real rows in the other tables, so they can be swapped in one at a time.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldops.domain import APPOINTMENT_SLOTS
from fieldops.functions.draws import DEFAULT_SEED, SeededRandom
from fieldops.sources.schemas import DIMENSIONS, get_primary_key
from fieldops.sources.tables import Tables
from fieldops.synthesis import tables as make
from fieldops.synthesis.parents import (
    DateKeys,
    StoredKeys,
    assign_exclusive_foreign_key,
)
from fieldops.warehouse import Warehouse, run_concurrently


class _SourceStarProfile(Tables):
    """Row counts and keys of the source tables, used to generate synthetic data."""

    def size(self, table: str) -> int:
        return self.read(table).count()

    def ids(self, table: str) -> DataFrame:
        ids_df = self.read(table, get_primary_key(table))
        return ids_df if table in DIMENSIONS else ids_df.distinct()

    def keys(self, table: str) -> StoredKeys:
        return StoredKeys(self.ids(table))

    def days(self) -> DateKeys:
        return DateKeys(
            *self.read("dim_date").agg(F.min("full_date"), F.max("full_date")).first()
        )

    def dimensions(self) -> make.Dimensions:
        dim_tables = "dim_customers", "dim_exchanges", "dim_engineers"
        return make.Dimensions(
            *run_concurrently(self.spark, self.keys, dim_tables), self.days()
        )


def synth_star_schema(
    spark: SparkSession,
    location: str,
    warehouse: str | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Load a synthetic warehouse of the source's size and date range, and return its row counts."""
    source = _SourceStarProfile(spark, location)
    date_keys = source.days()
    size = make.StarSize(
        customers=source.size("dim_customers"),
        engineers=source.size("dim_engineers"),
        exchanges=source.size("dim_exchanges"),
        orders=source.size("fact_orders"),
        tickets=source.size("fact_fault_tickets"),
        visits=source.size("fact_engineer_visits"),
        first_day=date_keys.first,
        last_day=date_keys.last,
    )
    target = Warehouse.for_loading(source, warehouse)
    target.replace_star(
        make.generate_star_schema(spark, size, seed), free_of_copies=True
    )
    return target.row_counts()


def synth_customers(
    spark: SparkSession, location: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Generate a synthetic customer dimension."""
    return make.customers(
        spark, _SourceStarProfile(spark, location).size("dim_customers"), seed
    )


def synth_engineers(
    spark: SparkSession, location: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Generate a synthetic engineer dimension."""
    return make.engineers(
        spark, _SourceStarProfile(spark, location).size("dim_engineers"), seed
    )


def synth_exchanges(
    spark: SparkSession, location: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Generate a synthetic exchange dimension."""
    return make.exchanges(
        spark, _SourceStarProfile(spark, location).size("dim_exchanges"), seed
    )


def synth_orders(
    spark: SparkSession, location: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Generate orders against the source dimensions, following the SLA rule."""
    source = _SourceStarProfile(spark, location)
    return make.orders(spark, source.size("fact_orders"), source.dimensions(), seed)


def synth_fault_tickets(
    spark: SparkSession, location: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Generate tickets against the source dimensions, following the resolution and repeat rules."""
    source = _SourceStarProfile(spark, location)
    return make.generate_fault_tickets(
        spark, source.size("fact_fault_tickets"), source.dimensions(), seed
    )


def synth_engineer_visits(
    spark: SparkSession, location: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Generate visits that each reference one source order or ticket."""
    source = _SourceStarProfile(spark, location)
    return make.generate_engineer_visits(
        spark,
        source.size("fact_engineer_visits"),
        order_ids=source.keys("fact_orders"),
        ticket_ids=source.keys("fact_fault_tickets"),
        engineer_ids=source.keys("dim_engineers"),
        days=source.days(),
        seed=seed,
    )


def redraw_ticket_timings(
    spark: SparkSession, location: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample a report date and resolution time uniformly for each source ticket."""
    source = _SourceStarProfile(spark, location)
    rng = SeededRandom("ticket_id", seed)
    tickets_df = source.days().assign(
        source.ids("fact_fault_tickets"), "reported_date_id", rng
    )
    resolution_hours = rng.real("hours", *make.RESOLUTION_HOURS, places=1)
    return tickets_df.withColumn("resolution_time_hours", resolution_hours)


def redraw_visit_categories(
    spark: SparkSession, location: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample a slot (uniform) and a status (weighted by typical share) for each source visit."""
    rng = SeededRandom("visit_id", seed)
    sampled_columns = {
        "appointment_slot": rng.choice("slot", APPOINTMENT_SLOTS),
        "visit_status": rng.weighted("status", make.VISIT_STATUS_SHARES),
    }
    return (
        _SourceStarProfile(spark, location)
        .ids("fact_engineer_visits")
        .withColumns(sampled_columns)
    )


def redraw_order_customers(
    spark: SparkSession, location: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Assign a random source customer to each source order to mask who placed it."""
    source = _SourceStarProfile(spark, location)
    rng = SeededRandom("order_id", seed)
    return source.keys("dim_customers").assign(
        source.ids("fact_orders"), "customer_id", rng
    )


def redraw_visit_jobs(
    spark: SparkSession, location: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Assign exactly one random source order or ticket to each source visit."""
    source = _SourceStarProfile(spark, location)
    return assign_exclusive_foreign_key(
        source.ids("fact_engineer_visits"),
        ("order_id", source.keys("fact_orders")),
        ("ticket_id", source.keys("fact_fault_tickets")),
        make.ORDER_VISIT_SHARE,
        SeededRandom("visit_id", seed),
    )
