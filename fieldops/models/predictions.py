"""Predict job outcomes using only features available when the job is placed or booked.

Each ``predict_`` job trains on one year, saves the model under ``model``, and scores the next
year with the saved model, returning predictions alongside actual outcomes. If no ``model`` path
is given, the model is written to the cluster's shared scratch folder as a trial run.
"""

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, date_add, exp, lead, lit, log, log1p

from fieldops import domain
from fieldops.functions import is_true
from fieldops.functions.dates import days_between
from fieldops.models import features
from fieldops.models.linear import LinearPredictor, ProbabilityPredictor, ValuePredictor
from fieldops.operators.calendar import first_day, with_calendar
from fieldops.operators.dimensions import with_attributes
from fieldops.operators.joins import look_up
from fieldops.sources.scratch import materialize, create_scratch_folder
from fieldops.sources.tables import Tables

TRAINING_YEAR = 2024
RECURRENCE_DAYS = 30

_GENEROUS_TARGET_DAYS = 30
_LOOK_BACK_DAYS = (7, 30, 90, 270)
_JOB_KEYS = ("customer_id", "engineer_id", "exchange_id")
_ENGINEER_ATTRIBUTES = ("engineer_region", "team", "experience_years")
_JOB_ATTRIBUTES = ("customer_type", "exchange_region", *_ENGINEER_ATTRIBUTES)


def _with_date_attributes(rows: DataFrame, tables: Tables, key: str) -> DataFrame:
    return with_calendar(
        rows, tables.read("dim_date"), key, "full_date", "day_of_week", "year"
    )


def _train_and_score(
    predictor: LinearPredictor, examples: DataFrame, model: str | None, year: int
) -> DataFrame:
    model = model or create_scratch_folder(examples.sparkSession)
    examples = materialize(examples.filter(col("year").isin(year, year + 1)))
    predictor.train(examples.filter(col("year") == year), model)
    return predictor.score(examples.filter(col("year") == year + 1), model)


def _read_orders_at_placement(tables: Tables, condition: Column) -> DataFrame:
    """Read orders matching ``condition`` and join the attributes known at placement time."""
    order_cols = (
        "order_date_id",
        "order_type",
        "status",
        "sla_target_days",
        "sla_breached",
    )
    orders = tables.read_once("fact_orders", *_JOB_KEYS, *order_cols).filter(condition)
    dated_orders = _with_date_attributes(orders, tables, "order_date_id")
    return with_attributes(dated_orders, tables, _JOB_ATTRIBUTES, row_id=["order_id"])


def _read_labelled_orders(tables: Tables) -> DataFrame:
    has_label = (col("status") == "Completed") & col("sla_breached").isNotNull()
    return _read_orders_at_placement(tables, has_label)


def _build_breach_predictor() -> LinearPredictor:
    return ProbabilityPredictor(
        row_id="order_id",
        label=col("sla_breached"),
        features=[
            *features.one_hot("order_type", domain.ORDER_TYPES),
            *features.clip_with_null_flag(
                log1p("sla_target_days"), 0, math.log1p(_GENEROUS_TARGET_DAYS)
            ),
            *features.job_features(),
        ],
        units=["exchange_id", "engineer_id"],
    )


def predict_sla_breach(
    spark: SparkSession,
    location: str,
    model: str | None = None,
    training_year: int = TRAINING_YEAR,
) -> DataFrame:
    """Predict each completed order's SLA breach probability as of placement time."""
    examples = _read_labelled_orders(Tables(spark, location))
    return _train_and_score(
        _build_breach_predictor(), examples, model, training_year
    ).select("order_id", "sla_breached", col("estimate").alias("breach_probability"))


def pending_order_risk(
    spark: SparkSession, location: str, model: str | None = None
) -> DataFrame:
    """Predict each pending order's SLA breach probability to prioritize follow-up.

    Uses the breach model saved under ``model``. If there is none, one is first trained on all
    completed orders and saved there.
    """
    tables = Tables(spark, location)
    predictor = _build_breach_predictor()
    model = model or create_scratch_folder(spark)
    if not predictor.is_stored(spark, model):
        predictor.train(materialize(_read_labelled_orders(tables)), model)
    scored = predictor.score(
        _read_orders_at_placement(tables, col("status") == "Pending"), model
    )
    return scored.select("order_id", col("estimate").alias("breach_probability"))


def predict_resolution_hours(
    spark: SparkSession,
    location: str,
    model: str | None = None,
    training_year: int = TRAINING_YEAR,
) -> DataFrame:
    """Predict each fault's resolution time in hours as of the time it was reported.

    The target is log-transformed, so predictions reflect typical resolution times and are not
    skewed by a few month-long faults.
    """
    tables = Tables(spark, location)
    hours_col = "resolution_time_hours"
    tickets = tables.read_once(
        "fact_fault_tickets", *_JOB_KEYS, "reported_date_id", "fault_type", hours_col
    ).filter(col(hours_col) > 0)
    tickets = _with_date_attributes(tickets, tables, "reported_date_id")
    predictor = ValuePredictor(
        row_id="ticket_id",
        label=log(col(hours_col) / 24),
        features=[
            *features.one_hot("fault_type", domain.FAULT_TYPES),
            *features.job_features(),
        ],
        units=["exchange_id", "engineer_id"],
        unit_shrinkage=30.0,
    )
    examples = with_attributes(tickets, tables, _JOB_ATTRIBUTES, ["ticket_id"])
    return _train_and_score(predictor, examples, model, training_year).select(
        "ticket_id", hours_col, (exp("estimate") * 24).alias("predicted_hours")
    )


def predict_missed_visit(
    spark: SparkSession,
    location: str,
    model: str | None = None,
    training_year: int = TRAINING_YEAR,
) -> DataFrame:
    """Predict the probability at booking time that each visit is missed rather than completed."""
    tables = Tables(spark, location)
    status = col("visit_status")
    visits = tables.read_once(
        "fact_engineer_visits",
        "order_id",
        "engineer_id",
        "scheduled_date_id",
        "visit_status",
        "appointment_slot",
    ).filter(status.isin("Completed", "Missed"))
    visits = _with_date_attributes(visits, tables, "scheduled_date_id").withColumn(
        "missed", status == "Missed"
    )
    predictor = ProbabilityPredictor(
        row_id="visit_id",
        label=col("missed"),
        features=[
            *features.one_hot("appointment_slot", domain.APPOINTMENT_SLOTS),
            *features.one_hot("engineer_region", domain.REGIONS),
            features.flag(col("order_id").isNotNull()),
            *features.engineer_features(),
            *features.day_features(),
        ],
        units=["engineer_id"],
    )
    examples = with_attributes(visits, tables, _ENGINEER_ATTRIBUTES, ["visit_id"])
    return _train_and_score(predictor, examples, model, training_year).select(
        "visit_id", "missed", col("estimate").alias("miss_probability")
    )


def _build_fault_histories(tickets: DataFrame, calendar: DataFrame) -> DataFrame:
    """Compute trailing fault counts and the recurrence label per customer and fault date.

    Aggregating by day bounds each window partition by the calendar, even for wholesale accounts.
    """
    window = Window.partitionBy("customer_id").orderBy("day")
    trailing_counts = {
        f"faults_{n}": F.sum("faults").over(window.rangeBetween(-n, -1))
        for n in _LOOK_BACK_DAYS
    }
    return (
        tickets.groupBy("customer_id", "full_date")
        .agg(F.count("*").alias("faults"))
        .withColumn("day", days_between(first_day(calendar), "full_date"))
        .withColumns(trailing_counts)
        .withColumn(
            "recurred",
            is_true(lead("day").over(window) - col("day") <= RECURRENCE_DAYS),
        )
    )


def predict_repeat_fault(
    spark: SparkSession,
    location: str,
    model: str | None = None,
    training_year: int = TRAINING_YEAR,
) -> DataFrame:
    """Predict the probability that each ticket's customer reports another fault within 30 days.

    Tickets from a year's last 30 days are excluded because their labels depend on the next year.
    """
    tables = Tables(spark, location)
    date_col = "reported_date_id"
    tickets = tables.read_once(
        "fact_fault_tickets", "customer_id", date_col, "fault_type"
    )
    tickets = _with_date_attributes(tickets, tables, date_col).dropna(
        subset=["customer_id", "full_date"]
    )
    histories = _build_fault_histories(tickets, tables.read("dim_date"))
    eligible_df = tickets.filter(
        F.year(date_add("full_date", RECURRENCE_DAYS)) == col("year")
    )
    examples = look_up(
        with_attributes(eligible_df, tables, ["customer_type"], ["ticket_id"]),
        histories,
        ["customer_id", "full_date"],
        row_id=["ticket_id"],
        probe=eligible_df,
    )
    fault_counts = [coalesce(f"faults_{n}", lit(0)) for n in _LOOK_BACK_DAYS]
    log_max_lookback = math.log1p(max(_LOOK_BACK_DAYS))
    predictor = ProbabilityPredictor(
        row_id="ticket_id",
        label=col("recurred"),
        features=[
            *features.one_hot("fault_type", domain.FAULT_TYPES),
            *features.one_hot("customer_type", domain.CUSTOMER_TYPES),
            *(log1p(count) for count in fault_counts),
            *(features.flag(count == 0) for count in fault_counts),
            *features.clip_with_null_flag(log("faults"), 0, log_max_lookback),
            # History is truncated early in the calendar, so zero counts are less informative.
            *features.clip_with_null_flag(log1p("day"), 0, log_max_lookback),
        ],
    )
    return _train_and_score(predictor, examples, model, training_year).select(
        "ticket_id", "recurred", col("estimate").alias("recurrence_probability")
    )
