"""Test boundary cases of the analyses against hand-calculated results."""

from datetime import date, datetime

import pytest

from fieldops.plans import (
    cleaning,
    customers,
    extracts,
    fact_builds,
    faults,
    orders,
    recurrence,
)
from fieldops.sources.tables import Tables
from tests.support import (
    DAYS,
    assert_matches_reference_sql,
    assert_same_rows,
    key_of_day,
    write_tables,
)


def tickets(*rows: dict) -> list[dict]:
    return [
        {"ticket_id": f"TCK{number:06}"} | row for number, row in enumerate(rows, 1)
    ]


def make_customer_tickets(customer_id: str, *date_keys: int) -> list[dict]:
    return [
        {"customer_id": customer_id, "reported_date_id": date_key}
        for date_key in date_keys
    ]


def completed(
    order_number: int, customer_id: str, date_key: int, duration_days: int
) -> dict:
    order = {
        "order_id": f"ORD{order_number:06}",
        "customer_id": customer_id,
        "order_date_id": date_key,
    }
    completion = {
        "order_type": "New Connection",
        "status": "Completed",
        "actual_completion_days": duration_days,
    }
    return order | completion


def test_ticket_with_invalid_resolved_date_key_closes_on_next_valid_date(
    spark, tmp_path
):
    resolved_keys = [
        20240230,
        20240300,
        20241301,
        20250007,
        20240101,
        99991231,
        2**62,
        None,
    ]
    rows = tickets(
        *(
            {"reported_date_id": 20240228, "resolved_date_id": key}
            for key in resolved_keys
        )
    )

    backlog_df = faults.open_ticket_backlog(
        spark, write_tables(tmp_path, fact_fault_tickets=rows)
    )

    assert_same_rows(
        backlog_df.filter("closed_tickets > 0 OR date_id IN (20240229, 20251231)").drop(
            "region"
        ),
        [
            (20240228, 8, 1, 7),
            (20240229, 0, 0, 7),
            (20240301, 0, 2, 5),
            (20250101, 0, 2, 3),
            (20251231, 0, 0, 3),
        ],
    )


def test_count_at_exactly_three_standard_deviations_is_not_a_spike(spark, tmp_path):
    """Daily ticket counts alternate between 2 and 0, giving a mean and standard deviation of 1."""
    baseline = DAYS[:28:2] * 2
    dates = {"ON": baseline + [DAYS[28]] * 4, "OVER": baseline + [DAYS[28]] * 5}
    dates["TOO SOON"] = [DAYS[27]] * 9
    rows = [
        {"exchange_id": exchange, "reported_date_id": key_of_day(d)}
        for exchange in dates
        for d in dates[exchange]
    ]
    location = write_tables(tmp_path, fact_fault_tickets=tickets(*rows))
    assert_same_rows(
        faults.exchange_fault_spikes(spark, location), [("OVER", DAYS[28], 5, 1, 1)]
    )


def test_censored_interval_counts_as_at_risk_but_not_as_failure(spark, tmp_path):
    """Faults recur after 2 and 10 days; the calendar's end censors the rest at 28, 0 and 5 days."""
    rows = make_customer_tickets(
        "A", 20251201, 20251201, 20251203
    ) + make_customer_tickets("B", 20251221, 20251231)
    location = write_tables(
        tmp_path,
        dim_customers=[{"customer_id": customer_id} for customer_id in "ABC"],
        fact_fault_tickets=tickets(*rows, *make_customer_tickets("C", 20251226)),
    )
    survival_df = recurrence.time_to_next_fault(spark, location)
    assert_same_rows(survival_df, [(None, 2, 4, 1, 0.75), (None, 10, 2, 1, 0.375)])


def test_early_life_window_includes_day_28_and_excludes_day_29(spark, tmp_path):
    rows = make_customer_tickets(
        "A", 20240102, 20240131, 20240201
    ) + make_customer_tickets("B", 20240201)
    location = write_tables(
        tmp_path,
        fact_orders=[completed(1, "A", 20240101, 2), completed(2, "B", 20240101, 2)],
        fact_fault_tickets=tickets(*rows),
    )
    assert_same_rows(
        recurrence.early_life_faults(spark, location),
        [("ORD000001", "A", DAYS[2], 1, 28), ("ORD000002", "B", DAYS[2], 0, None)],
    )


def test_last_order_includes_same_day_completions_and_breaks_ties_by_number(
    spark, tmp_path
):
    order_specs = [(999_999, 20240101, 4), (1_000_000, 20240103, 2), (7, 20240101, 5)]
    location = write_tables(
        tmp_path,
        fact_orders=[
            completed(number, "A", date_key, days)
            for number, date_key, days in order_specs
        ],
        fact_fault_tickets=tickets(
            *make_customer_tickets("A", 20240104, 20240105, 20250106, 20240230)
        ),
    )
    assert_same_rows(
        recurrence.last_order_before_fault(spark, location).drop("order_type"),
        [
            ("TCK000001", None, None),
            ("TCK000002", "ORD1000000", 0),
            ("TCK000003", "ORD000007", 366),
            ("TCK000004", None, None),
        ],
    )


def test_status_history_keeps_zero_length_intervals(spark, tmp_path):
    nine_am, ten_am, noon = (datetime(2026, 1, 1, hour) for hour in (9, 10, 12))
    events = [
        (9, nine_am, None),
        (8, nine_am, None),
        (1, ten_am, "Completed"),
        (2, ten_am, None),
    ]
    events.append((3, noon, None))
    feed = [
        {
            "message_id": message_id,
            "order_id": "ORD1",
            "changed_at": changed_at,
            "status": status,
        }
        for message_id, changed_at, status in events * 2
    ]
    assert_same_rows(
        orders.order_status_history(spark, write_tables(tmp_path, order_feed=feed)),
        [
            ("ORD1", 1, None, 2, nine_am, ten_am, False),
            ("ORD1", 2, "Completed", 1, ten_am, ten_am, False),
            ("ORD1", 3, None, 2, ten_am, None, True),
        ],
    )


def test_cube_distinguishes_null_values_from_subtotals(spark, tmp_path):
    location = write_tables(
        tmp_path,
        dim_customers=[{"customer_id": "A", "region": "Wales"}],
        fact_orders=[
            completed(1, "A", 0, 1),
            completed(2, "B", 0, 9) | {"sla_breached": True},
        ],
    )
    assert_same_rows(
        orders.sla_slicer_cube(spark, location).filter("rolled_up IN (3, 7)"),
        [
            (3, "Wales", None, None, 1, 1, 0, 1, 0.0),
            (3, None, None, None, 1, 1, 1, 1, 100.0),
            (7, None, None, None, 2, 2, 1, 2, 50.0),
        ],
    )


def test_due_date_is_null_only_outside_valid_date_range(spark, tmp_path):
    due_dates = {-1: date(2025, 12, 31), 3651: date(2035, 12, 31), 2_912_442: date.max}
    due_dates |= dict.fromkeys([2_912_443, -800_000, 2**63 - 1, -(2**63)])
    feed = [
        {"message_id": n, "order_date": date(2026, 1, 1), "sla_target_days": n}
        for n in due_dates
    ]
    deadlines_df = extracts.order_message_deadlines(
        spark, write_tables(tmp_path, order_feed=feed)
    )
    assert_same_rows(deadlines_df.drop("age_days"), due_dates.items())


def test_unit_at_exactly_three_standard_deviations_is_not_an_outlier(spark, tmp_path):
    """Half of all orders breach, so nine orders expect 4.5 breaches with a standard deviation of 1.5."""
    breaches = {
        "NINE": [True] * 9,
        "NONE": [False] * 9,
        "TEN": [True] * 10,
        None: [False] * 10,
    }
    flags = [(engineer, flag) for engineer in breaches for flag in breaches[engineer]]
    rows = [
        completed(n, "A", 20240101, 1) | {"engineer_id": engineer, "sla_breached": flag}
        for n, (engineer, flag) in enumerate(flags)
    ]
    outliers_df = orders.adjusted_breach_outliers(
        spark, write_tables(tmp_path, fact_orders=rows)
    )
    assert_same_rows(
        outliers_df.filter("unit_kind = 'engineer'").select(
            "unit", "breach_ratio", "verdict"
        ),
        [
            ("NINE", 2.0, "as expected"),
            ("NONE", 0.0, "as expected"),
            ("TEN", 2.0, "worse"),
            (None, 0.0, "better"),
        ],
    )


def test_cleaning_normalizes_categories_first_and_is_idempotent(spark, tmp_path):
    order = completed(1, "GHOST", 20240101, 3) | {
        "status": " COMPLETED",
        "sla_target_days": 2,
    }
    source = write_tables(tmp_path / "source", fact_orders=[order, order])
    output = str(tmp_path / "clean")

    assert_same_rows(
        cleaning.clean_star_schema(spark, source, output),
        [
            ("fact_orders", "ORD000001", "status", " COMPLETED", "Completed"),
            ("fact_orders", "ORD000001", "sla_breached", None, "true"),
            ("dim_customers", "GHOST", "customer_id", None, "GHOST"),
        ],
    )
    cleaned_df = Tables(spark, output).read("fact_orders", "status", "sla_breached")
    assert_same_rows(cleaned_df, [("Completed", True)])
    assert_same_rows(cleaning.clean_star_schema(spark, output), [])


@pytest.mark.parametrize(
    "job", [fact_builds.flag_repeat_faults, fact_builds.ticket_occurrences]
)
def test_row_numbering_is_continuous_across_buckets(spark, messy, monkeypatch, job):
    monkeypatch.setattr(fact_builds, "TICKETS_PER_BUCKET", 7)
    assert_matches_reference_sql(job, job(spark, messy), messy)


def test_top_customers_match_reference_above_spark_limit_threshold(
    spark, messy, as_if_large
):
    top_df = customers.top_fault_customers(spark, messy, places=5000).filter(
        "place <= 10"
    )
    assert_matches_reference_sql(customers.top_fault_customers, top_df, messy)
