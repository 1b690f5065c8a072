from datetime import date

from pyspark.sql.functions import lit

from fieldops.functions import rules
from fieldops.functions.dates import date_from_key
from fieldops.functions.keys import TICKET_KEY
from fieldops.functions.measures import exact_sum, mean_from_scaled_sum, percentage
from fieldops.operators.calendar import build_calendar
from fieldops.sources.literals import literal_frame
from tests.support import CALENDAR, DAYS, assert_same_rows


def assert_expression_results(
    spark, expression, schema: str, cases: list[tuple]
) -> None:
    """Check the expression on each case: input values matching the schema, then the expected value."""
    df = literal_frame(spark, [case[:-1] for case in cases], schema)
    assert [value for (value,) in df.select(expression).collect()] == [
        case[-1] for case in cases
    ]


def test_percentage_divides_before_multiplying(spark):
    cases = [
        (23, 160, 14.37),
        (1, 800, 0.13),
        (3, 2, 150.0),
        (1, 0, None),
        (None, 4, None),
    ]
    assert_expression_results(
        spark, percentage("part", "whole"), "part bigint, whole bigint", cases
    )


def test_mean_rounds_half_away_from_zero_at_any_magnitude(spark):
    multiplier = 10**12
    cases = [
        (205, 2, 10.3),
        (-205, 2, -10.3),
        (-1, 3, 0.0),
        (205 * multiplier - 1, 2 * multiplier, 10.2),
        (None, 0, None),
    ]
    assert_expression_results(
        spark,
        mean_from_scaled_sum("tenths", "n", places=1),
        "tenths bigint, n bigint",
        cases,
    )


def test_exact_sum_avoids_overflow_and_precision_loss(spark):
    rows = [(n,) for n in (2**63 - 1, 2**63 - 1, 7, None, 1 - 2**63, 1 - 2**63)]
    assert literal_frame(spark, rows, "n bigint").select(exact_sum("n")).first()[0] == 7


def test_keys_are_zero_padded_without_truncation(spark):
    cases = [(7, "TCK000007"), (1_000_000, "TCK1000000"), (None, None)]
    assert_expression_results(spark, TICKET_KEY.text("n"), "n bigint", cases)
    assert_expression_results(
        spark, TICKET_KEY.number("id"), "id string", [case[::-1] for case in cases]
    )


def test_date_from_key_parses_only_valid_dates(spark):
    invalid_cases = [
        (key, None) for key in (None, 0, -20240101, 20230229, 20241301, 20240100, 2**62)
    ]
    valid_cases = [(20240229, date(2024, 2, 29)), (99991231, date.max)]
    assert_expression_results(
        spark, date_from_key("key"), "key bigint", valid_cases + invalid_cases
    )


def test_only_completed_orders_over_target_breach_sla(spark):
    cases = [
        ("Completed", 4, True),
        ("Completed", 3, False),
        ("Completed", None, None),
        ("completed", 9, False),
        (None, 9, False),
    ]
    is_breached = rules.sla_breached("status", "days", lit(3))
    assert_expression_results(spark, is_breached, "status string, days bigint", cases)


def test_negative_hours_give_earlier_resolved_date(spark):
    cases = [(23.9, 20240301), (24.0, 20240302), (-0.5, 20240229), (None, None)]
    resolved_key = rules.resolved_date_key(lit(date(2024, 3, 1)), "hours")
    assert_expression_results(spark, resolved_key, "hours double", cases)


def test_calendar_includes_start_and_end_dates(spark):
    assert_same_rows(build_calendar(spark, DAYS[0], DAYS[-1]), CALENDAR)
    assert build_calendar(spark, DAYS[5], DAYS[0]).isEmpty()
