"""Synthetic table generators. Output follows the business rules and is deterministic per seed."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat, concat_ws, lit, when

from fieldops import domain
from fieldops.functions import keys, rules
from fieldops.functions.dates import date_from_key
from fieldops.functions.draws import DEFAULT_SEED, SeededRandom
from fieldops.operators.calendar import build_calendar
from fieldops.operators.feeds import with_repeat_flag
from fieldops.sources.schemas import STAR, get_primary_key
from fieldops.synthesis.parents import (
    DateKeys,
    SequentialKeys,
    ParentKeys,
    assign_exclusive_foreign_key,
)

# Distribution parameters for a typical operation: proportions and inclusive ranges.
CUSTOMER_TYPE_SHARES = {"Residential": 0.8, "Business": 0.2}
EXPERIENCE_YEARS = (1, 20)
ORDER_STATUS_SHARES = {"Completed": 0.75, "Pending": 0.15, "Cancelled": 0.10}
SLA_TARGET_DAYS = (1, 2, 3, 5, 7)
LATE_SHARE = 0.2
DAYS_LATE = (1, 5)
DAYS_EARLY = (0, 1)
RESOLUTION_HOURS = (1.0, 72.0)
REPEAT_SHARE = 0.3
ORDER_VISIT_SHARE = 0.55
VISIT_STATUS_SHARES = {
    "Completed": 0.70,
    "Missed": 0.10,
    "Rescheduled": 0.15,
    "Cancelled": 0.05,
}
TRAVEL_MINUTES = (5, 90)

# Fragments used to generate fictional person and town names.
_GIVEN_NAMES = """
    Ada Alun Amira Bea Callum Chidi Dara Edith Farah Gethin Hana Idris Isla Jonah Kavya Lorna
    Marek Nia Omar Priya Quinn Rhea Sami Tomos Una Vik Wren Yusuf Zoe
""".split()
_STEMS = """
    Alder Ash Birch Brack Cald Dun Elm Fen Gors Harrow Ivy Kel Lang Marl Nether Oak Pen Quarn
    Rush Stan Thorn Ul Wend Yar
""".split()
_SURNAME_ENDINGS = (
    "by croft dale er field ham ley man more ridge son well wood worth".split()
)
_TOWN_ENDINGS = (
    "borough bridge bury caster combe ford gate haven minster mouth stead wick".split()
)
# Letters that are valid in every letter position of a UK postcode.
_POSTCODE_LETTERS = "ABDEFGHLNPRSTUWY"

_ROWS_PER_TASK = 5_000_000


def _numbered(spark: SparkSession, count: int) -> DataFrame:
    """Generate rows with ``id`` from 1 to ``count``, partitioned for reasonably sized files."""
    num_partitions = max(spark.sparkContext.defaultParallelism, count // _ROWS_PER_TASK)
    return spark.range(1, count + 1, numPartitions=num_partitions)


@dataclass(frozen=True)
class Dimensions:
    """Dimension keys referenced by orders and tickets."""

    customers: ParentKeys
    exchanges: ParentKeys
    engineers: ParentKeys
    days: ParentKeys

    def raise_jobs(
        self, spark: SparkSession, count: int, draws: SeededRandom
    ) -> DataFrame:
        """Generate rows with a sequential ``id`` and a random customer key."""
        return self.customers.assign(_numbered(spark, count), "customer_id", draws)

    def dispatch(
        self, rows: DataFrame, date_column: str, draws: SeededRandom
    ) -> DataFrame:
        """Assign random exchange, engineer and date keys to each row."""
        rows = self.exchanges.assign(rows, "exchange_id", draws)
        rows = self.engineers.assign(rows, "engineer_id", draws)
        return self.days.assign(rows, date_column, draws)


@dataclass(frozen=True)
class StarSize:
    """Row counts and date range of a synthetic star schema. Defaults to a small demo dataset."""

    customers: int = 500
    engineers: int = 30
    exchanges: int = 15
    orders: int = 3000
    tickets: int = 1500
    visits: int = 4000
    first_day: date = date(2024, 1, 1)
    last_day: date = date(2025, 12, 31)

    def scaled(self, factor: float) -> "StarSize":
        """Return a copy with row counts scaled by ``factor`` and the same date range."""
        sizes = {
            name: max(round(value * factor), 1) if isinstance(value, int) else value
            for name, value in vars(self).items()
        }
        return StarSize(**sizes)


def _finalize_table(
    name: str, key_format: keys.KeyFormat, rows: DataFrame, **columns: Column
) -> DataFrame:
    """Derive the primary key from ``id``, add ``columns`` and cast to the table's schema."""
    populated_df = rows.withColumns(
        {get_primary_key(name): key_format.text("id"), **columns}
    )
    return populated_df.select(
        *(col(field.name).cast(field.dataType) for field in STAR[name])
    )


def _random_person_name(draws: SeededRandom) -> Column:
    surname = concat(
        draws.choice("stem", _STEMS), draws.choice("ending", _SURNAME_ENDINGS)
    )
    return concat_ws(" ", draws.choice("given name", _GIVEN_NAMES), surname)


def _random_town(draws: SeededRandom, name: str) -> Column:
    stem = draws.choice(f"{name} stem", _STEMS)
    suffix = draws.choice(f"{name} end", _TOWN_ENDINGS)
    return concat(stem, suffix)


def _random_postcode(draws: SeededRandom) -> Column:
    a, b, c, d = (draws.choice(f"letter {n}", _POSTCODE_LETTERS) for n in range(4))
    district = draws.integer("district", 1, 99)
    sector = draws.integer("sector", 0, 9)
    return concat(a, b, district.cast("string"), lit(" "), sector.cast("string"), c, d)


def customers(spark: SparkSession, count: int, seed: int = DEFAULT_SEED) -> DataFrame:
    rng = SeededRandom("id", seed, scope="customer")
    return _finalize_table(
        "dim_customers",
        keys.CUSTOMER_KEY,
        _numbered(spark, count),
        customer_name=_random_person_name(rng),
        region=rng.choice("region", domain.REGIONS),
        postcode=_random_postcode(rng),
        customer_type=rng.weighted("type", CUSTOMER_TYPE_SHARES),
    )


def engineers(spark: SparkSession, count: int, seed: int = DEFAULT_SEED) -> DataFrame:
    rng = SeededRandom("id", seed, scope="engineer")
    return _finalize_table(
        "dim_engineers",
        keys.ENGINEER_KEY,
        _numbered(spark, count),
        engineer_name=_random_person_name(rng),
        region=rng.choice("region", domain.REGIONS),
        team=rng.choice("team", domain.TEAMS),
        experience_years=rng.integer("experience", *EXPERIENCE_YEARS),
    )


def exchanges(spark: SparkSession, count: int, seed: int = DEFAULT_SEED) -> DataFrame:
    """Generate exchanges. The town in an exchange's name may differ from its city."""
    rng = SeededRandom("id", seed, scope="exchange")
    return _finalize_table(
        "dim_exchanges",
        keys.EXCHANGE_KEY,
        _numbered(spark, count),
        exchange_name=rules.exchange_label(_random_town(rng, "name")),
        region=rng.choice("region", domain.REGIONS),
        city=_random_town(rng, "city"),
    )


def orders(
    spark: SparkSession, count: int, parents: Dimensions, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Generate orders, deriving completion days and the breach flag from status and SLA target."""
    rng = SeededRandom("id", seed, scope="order")
    delay_days = when(
        rng.chance("late", LATE_SHARE), rng.integer("days late", *DAYS_LATE)
    )
    delay_days = delay_days.otherwise(-rng.integer("days early", *DAYS_EARLY))
    orders_df = (
        parents.dispatch(parents.raise_jobs(spark, count, rng), "order_date_id", rng)
        .withColumn("status", rng.weighted("status", ORDER_STATUS_SHARES))
        .withColumn("sla_target_days", rng.choice("target", SLA_TARGET_DAYS))
        .withColumn("days", rules.at_least_one_day(col("sla_target_days") + delay_days))
    )
    return _finalize_table(
        "fact_orders",
        keys.ORDER_KEY,
        orders_df,
        order_type=rng.choice("type", domain.ORDER_TYPES),
        actual_completion_days=rules.completion_days("status", "days"),
        sla_breached=rules.sla_breached("status", "days", "sla_target_days"),
    )


def generate_fault_tickets(
    spark: SparkSession, count: int, parents: Dimensions, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Generate tickets, deriving the resolved date from the report date and resolution time.

    A customer's first ticket is never flagged as a repeat.
    """
    rng = SeededRandom("id", seed, scope="ticket")
    tickets_df = parents.raise_jobs(spark, count, rng).withColumns(
        {"ticket_no": col("id"), "claimed": rng.chance("repeat", REPEAT_SHARE)}
    )
    hours = rng.real("hours", *RESOLUTION_HOURS, places=1)
    return _finalize_table(
        "fact_fault_tickets",
        keys.TICKET_KEY,
        parents.dispatch(
            with_repeat_flag(tickets_df, "claimed"), "reported_date_id", rng
        ),
        fault_type=rng.choice("type", domain.FAULT_TYPES),
        resolution_time_hours=hours,
        resolved_date_id=rules.resolved_date_key(
            date_from_key("reported_date_id"), hours
        ),
    )


def generate_engineer_visits(
    spark: SparkSession,
    count: int,
    *,
    order_ids: ParentKeys,
    ticket_ids: ParentKeys,
    engineer_ids: ParentKeys,
    days: ParentKeys,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Generate visits that each reference exactly one order or ticket.

    The engineer and date are sampled independently of that order or ticket.
    """
    rng = SeededRandom("id", seed, scope="visit")
    foreign_keys = ("order_id", order_ids), ("ticket_id", ticket_ids)
    visits_df = assign_exclusive_foreign_key(
        _numbered(spark, count), *foreign_keys, ORDER_VISIT_SHARE, rng
    )
    visits_df = engineer_ids.assign(visits_df, "engineer_id", rng)
    return _finalize_table(
        "fact_engineer_visits",
        keys.VISIT_KEY,
        days.assign(visits_df, "scheduled_date_id", rng),
        visit_status=rng.weighted("status", VISIT_STATUS_SHARES),
        appointment_slot=rng.choice("slot", domain.APPOINTMENT_SLOTS),
        travel_time_minutes=rng.integer("travel", *TRAVEL_MINUTES),
        visit_outcome=rng.choice("outcome", domain.VISIT_OUTCOMES),
    )


def generate_star_schema(
    spark: SparkSession, size: StarSize, seed: int = DEFAULT_SEED
) -> dict[str, DataFrame]:
    """Generate all seven tables with referential integrity, keyed by table name."""
    dimensions = Dimensions(
        customers=SequentialKeys(keys.CUSTOMER_KEY, size.customers),
        exchanges=SequentialKeys(keys.EXCHANGE_KEY, size.exchanges),
        engineers=SequentialKeys(keys.ENGINEER_KEY, size.engineers),
        days=DateKeys(size.first_day, size.last_day),
    )
    return {
        "dim_date": build_calendar(spark, size.first_day, size.last_day),
        "dim_customers": customers(spark, size.customers, seed),
        "dim_engineers": engineers(spark, size.engineers, seed),
        "dim_exchanges": exchanges(spark, size.exchanges, seed),
        "fact_orders": orders(spark, size.orders, dimensions, seed),
        "fact_fault_tickets": generate_fault_tickets(
            spark, size.tickets, dimensions, seed
        ),
        "fact_engineer_visits": generate_engineer_visits(
            spark,
            size.visits,
            order_ids=SequentialKeys(keys.ORDER_KEY, size.orders),
            ticket_ids=SequentialKeys(keys.TICKET_KEY, size.tickets),
            engineer_ids=dimensions.engineers,
            days=dimensions.days,
            seed=seed,
        ),
    }
