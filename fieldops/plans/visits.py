"""Analyses of engineers' appointments."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    least,
    lit,
    min_by,
    struct,
    try_divide,
    when,
)

from fieldops.domain import VISIT_OUTCOMES
from fieldops.functions import is_true, rules, integer_divide
from fieldops.functions.dates import days_between
from fieldops.functions.draws import DEFAULT_SEED, SeededRandom
from fieldops.functions.measures import Measure, exact_sum
from fieldops.operators.calendar import with_calendar
from fieldops.operators.dimensions import with_attributes
from fieldops.operators.field_jobs import (
    JOB_KEY,
    VISIT_ORDER,
    union_jobs,
    prepare_visits_for_ordering,
    with_job_key,
)
from fieldops.operators.joins import aggregate_by_dimension, look_up
from fieldops.operators.scheduling import (
    ENGINEER_DAY_KEY,
    bookings,
    reassign_conflicting_bookings,
)
from fieldops.operators.sequences import top_n_per_group
from fieldops.sources.tables import Tables

_OUTCOME_COLUMNS = ("fixed_visits", "parts_needed", "customer_no_show", "access_issue")


def visits_with_job(spark: SparkSession, location: str) -> DataFrame:
    """Enrich each visit with its job's customer, exchange, type and wait time in days.

    ``job_kind`` is ``order`` or ``ticket`` for matched visits. Otherwise the job columns are null
    and it is ``unknown`` if the referenced job is missing, or ``both`` or ``none`` if the visit
    does not reference exactly one job.
    """
    tables = Tables(spark, location)
    calendar_df = tables.read("dim_date")
    jobs_df = union_jobs(tables.read("fact_orders"), tables.read("fact_fault_tickets"))
    jobs_df = with_calendar(jobs_df, calendar_df, "job_date_id", "full_date").select(
        *JOB_KEY,
        struct("customer_id", "exchange_id", "job_type", "full_date").alias("job"),
    )
    has_one_job = rules.references_one_job("order_id", "ticket_id")
    visits_df = tables.read_once(
        "fact_engineer_visits", "order_id", "ticket_id", "scheduled_date_id"
    )
    visits_df = with_job_key(visits_df).select(
        "visit_id",
        "scheduled_date_id",
        "job_id",
        when(has_one_job, col("job_kind"))
        .when(col("job_id").isNull(), "none")
        .otherwise("both")
        .alias("job_kind"),
    )
    joined_df = look_up(visits_df, jobs_df, JOB_KEY, row_id=["visit_id"])
    is_unmatched = col("job_kind").isin("order", "ticket") & col("job").isNull()
    return with_calendar(
        joined_df, calendar_df, "scheduled_date_id", "full_date"
    ).select(
        "visit_id",
        when(is_unmatched, "unknown").otherwise(col("job_kind")).alias("job_kind"),
        "job.customer_id",
        "job.exchange_id",
        "job.job_type",
        days_between("job.full_date", "full_date").alias("wait_days"),
    )


def first_time_fix_rate(spark: SparkSession, location: str) -> DataFrame:
    """Compute first-time fix rate and visits per job, by the engineer of each job's first visit."""
    tables = Tables(spark, location)
    visits_df = tables.read_once(
        "fact_engineer_visits",
        "order_id",
        "ticket_id",
        "engineer_id",
        "scheduled_date_id",
        "visit_status",
        "visit_outcome",
    )
    is_fixed = (col("visit_status") == "Completed") & (col("visit_outcome") == "Fixed")
    first_visit = min_by(
        struct("engineer_id", is_fixed.alias("fixed")), struct(*VISIT_ORDER)
    )
    return (
        prepare_visits_for_ordering(visits_df, tables.read("dim_date"))
        .groupBy(JOB_KEY)
        .agg(first_visit.alias("first"), count("*").alias("visits"))
        .groupBy("first.engineer_id")
        .agg(
            count("*").alias("jobs"),
            count_if("first.fixed").alias("fixed_first_time"),
            (count_if("first.fixed") / count("*")).alias("fix_rate"),
            avg("visits").alias("visits_per_job"),
        )
    )


def _read_bookings(tables: Tables, *extra_columns: str) -> DataFrame:
    columns = (*ENGINEER_DAY_KEY, "appointment_slot", "visit_status", *extra_columns)
    return bookings(
        tables.read_once("fact_engineer_visits", *columns), tables.read("dim_date")
    )


def engineer_slot_clashes(spark: SparkSession, location: str) -> DataFrame:
    """Count conflicting visits and pairs for each day on which an engineer is double-booked.

    Any two bookings on the same day conflict unless one is AM and the other PM, so the pair count
    is derived from the per-slot counts without a self-join.
    """
    slot = col("appointment_slot")
    daily_counts_df = (
        _read_bookings(Tables(spark, location))
        .groupBy(ENGINEER_DAY_KEY)
        .agg(
            count("*").alias("bookings"),
            count_if(slot == "AM").alias("am"),
            count_if(slot == "PM").alias("pm"),
        )
    )
    n_bookings = col("bookings")
    n_am = col("am")
    n_pm = col("pm")
    n_conflict_free = when(n_bookings > n_am + n_pm, 0).otherwise(
        (n_am == 1).cast("int") + (n_pm == 1).cast("int")
    )
    return daily_counts_df.select(
        *ENGINEER_DAY_KEY,
        "bookings",
        (n_bookings - n_conflict_free).alias("clashing_visits"),
        (integer_divide(n_bookings * (n_bookings - 1), 2) - n_am * n_pm).alias(
            "clashing_pairs"
        ),
    ).filter(col("clashing_pairs") > 0)


def rebalance_visit_assignments(spark: SparkSession, location: str) -> DataFrame:
    """Propose an engineer from the same region and team for each visit that must be reassigned.

    Reassigns the fewest visits needed to resolve all conflicts without creating new ones. A daily
    rotation spreads the work; within it, engineers with short travel times and a light workload
    take priority. ``outcome`` is ``reassigned``, or the reason the visit must be rescheduled:
    ``no_free_colleague``, or ``no_pool`` if its engineer has no known region and team.
    """
    tables = Tables(spark, location)
    return reassign_conflicting_bookings(
        _read_bookings(tables, "travel_time_minutes"), tables.read("dim_engineers")
    )


def out_of_region_travel(spark: SparkSession, location: str) -> DataFrame:
    """Aggregate visits, missed visits and travel time by engineer and job exchange region."""
    tables = Tables(spark, location)
    jobs_df = union_jobs(tables.read("fact_orders"), tables.read("fact_fault_tickets"))
    visits_df = tables.read_once(
        "fact_engineer_visits",
        "order_id",
        "ticket_id",
        "engineer_id",
        "visit_status",
        "travel_time_minutes",
    )
    region_totals_df = aggregate_by_dimension(
        with_attributes(
            with_job_key(visits_df), tables, ["engineer_region"], row_id=["visit_id"]
        ),
        with_attributes(jobs_df, tables, ["exchange_region"], row_id=JOB_KEY),
        JOB_KEY,
        ["engineer_region", "exchange_region"],
        {
            "total_visits": Measure(count("*")),
            "missed_visits": Measure(count_if(col("visit_status") == "Missed")),
            "timed_visits": Measure(count("travel_time_minutes")),
            "minutes": Measure(exact_sum("travel_time_minutes")),
        },
    )
    return region_totals_df.select(
        "engineer_region",
        col("exchange_region").alias("job_region"),
        (col("engineer_region") != col("exchange_region")).alias("out_of_region"),
        "total_visits",
        "missed_visits",
        try_divide(col("minutes").cast("double"), "timed_visits").alias(
            "avg_travel_minutes"
        ),
    )


def visit_outcomes_by_slot(spark: SparkSession, location: str) -> DataFrame:
    """Count visit outcomes by weekday and appointment slot to show which appointments fail."""
    tables = Tables(spark, location)
    visits_df = tables.read("fact_engineer_visits")
    calendar_df = tables.read("dim_date")
    outcome = col("visit_outcome")
    return (
        with_calendar(
            visits_df, calendar_df, "scheduled_date_id", "day_of_week", "is_weekend"
        )
        .groupBy("day_of_week", "appointment_slot", "is_weekend")
        .agg(
            count("*").alias("total_visits"),
            *(
                count_if(outcome == value).alias(name)
                for value, name in zip(VISIT_OUTCOMES, _OUTCOME_COLUMNS, strict=True)
            ),
            count_if(~is_true(outcome.isin(*VISIT_OUTCOMES))).alias("other_outcome"),
        )
    )


def visit_audit_sample(
    spark: SparkSession, location: str, per_engineer: int = 5, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return a reproducible random sample of completed visits to audit, stratified by engineer.

    ``weight`` is the number of the engineer's completed visits that each sampled visit represents.
    """
    eligible_df = (
        Tables(spark, location)
        .read_once("fact_engineer_visits", "engineer_id", "visit_status")
        .filter(col("engineer_id").isNotNull() & (col("visit_status") == "Completed"))
    )
    randomized_df = eligible_df.withColumn(
        "lot", SeededRandom("visit_id", seed).fraction("audit")
    )
    sample_df = top_n_per_group(
        randomized_df, ["engineer_id"], ["lot", "visit_id"], per_engineer, "draw_no"
    )
    n_completed = col("completed_visits")
    totals_df = eligible_df.groupBy("engineer_id").agg(
        count("*").alias("completed_visits")
    )
    return sample_df.join(totals_df, "engineer_id").select(
        "engineer_id",
        "draw_no",
        "visit_id",
        n_completed,
        (n_completed / least(n_completed, lit(per_engineer))).alias("weight"),
    )
