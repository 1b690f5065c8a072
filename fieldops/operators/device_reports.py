"""Parse and validate the JSON visit reports sent by engineers' devices."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    explode,
    from_json,
    get,
    get_json_object,
    lit,
    schema_of_variant,
    size,
    when,
    xxhash64,
)

from fieldops.functions import is_true, rules
from fieldops.functions.dates import date_key
from fieldops.sources.schemas import FACTS

ACCEPTED = "accepted"
LANDING_COLUMNS = ("message_id", "received_at", *FACTS["fact_engineer_visits"].names)
QUARANTINE_COLUMNS = ("message_id", "received_at", "verdict", "visit_id", "payload")

# Fields that need a JSON type check are read as variants; a string column coerces any value.
_REPORT_SCHEMA = """
    visit_id variant, order_id string, ticket_id string, engineer_id string, scheduled_date string,
    visit_status string, appointment_slot string, travel_time_minutes variant, visit_outcome string
"""
_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_ISO_DATE = r"\A(?!0000)\d{4}-\d{2}-\d{2}\z"


def _with_report(messages: DataFrame) -> DataFrame:
    """Add ``report``: the parsed payload, or null unless it is exactly one JSON object.

    Spark's parser ignores trailing content after the first value. To detect it, the payload is
    wrapped in a two-element array with a sentinel object holding the payload's hash, and is
    valid only if that sentinel is parsed back unchanged.
    """
    checksum = xxhash64("payload").cast("string")
    wrapped = concat(lit("["), "payload", lit(',{"seal":"'), checksum, lit('"}]'))
    items = from_json(
        wrapped, f"array<struct<{_REPORT_SCHEMA}, seal string>>", _STRICT_JSON
    )
    is_well_formed = (size("items") == 2) & (get("items", 1)["seal"] == checksum)
    # explode blocks predicate pushdown, so downstream filters do not re-parse each payload.
    parsed = messages.select("*", explode(array(items)).alias("items"))
    return parsed.withColumn("report", when(is_well_formed, get("items", 0)))


def parse_reports(messages: DataFrame) -> DataFrame:
    """Parse each message's payload into visit fact columns and add a validation ``verdict``.

    The verdict is ``accepted`` or the first failed check: ``malformed`` (not one JSON object),
    ``no_visit_id``, ``bad_parent`` (not exactly one of order and ticket), ``bad_date`` (not a
    valid yyyy-mm-dd date) or ``bad_travel`` (neither null nor a JSON integer).
    """
    report = col("report")
    visit_id, travel_time, date_str = (
        report[field] for field in ("visit_id", "travel_time_minutes", "scheduled_date")
    )
    # An object with duplicate keys parses to a null variant, just like a missing field.
    travel_missing = get_json_object("payload", "$.travel_time_minutes").isNull()
    travel_type = coalesce(schema_of_variant(travel_time), when(travel_missing, "VOID"))
    validated_cols = {
        "visit_id": when(
            schema_of_variant(visit_id) == "STRING", visit_id.cast("string")
        ),
        "scheduled_date_id": date_key(
            when(date_str.rlike(_ISO_DATE), date_str.try_cast("date"))
        ),
        "travel_time_minutes": when(
            travel_type == "BIGINT", travel_time.try_cast("bigint")
        ),
    }
    passthrough_cols = {
        name: report[name]
        for name in FACTS["fact_engineer_visits"].names
        if name not in validated_cols
    }
    verdict = (
        when(report.isNull(), "malformed")
        .when(col("visit_id").isNull(), "no_visit_id")
        .when(~rules.references_one_job("order_id", "ticket_id"), "bad_parent")
        .when(col("scheduled_date_id").isNull(), "bad_date")
        .when(~is_true(travel_type.isin("BIGINT", "VOID")), "bad_travel")
        .otherwise(ACCEPTED)
    )
    return (
        _with_report(messages)
        .withColumns(validated_cols | passthrough_cols)
        .select(*LANDING_COLUMNS, verdict.alias("verdict"), "payload")
    )


def accepted(reports: DataFrame) -> DataFrame:
    return reports.filter(col("verdict") == ACCEPTED).select(*LANDING_COLUMNS)


def get_rejected_reports(reports: DataFrame) -> DataFrame:
    return reports.filter(col("verdict") != ACCEPTED).select(*QUARANTINE_COLUMNS)


def clear_accepted_payloads(reports: DataFrame) -> DataFrame:
    """Null out ``payload``, by far the largest column, except on rows that will be quarantined."""
    return reports.withColumn(
        "payload", when(col("verdict") != ACCEPTED, col("payload"))
    )
