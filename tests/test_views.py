"""Test the views and their derived metrics against hand-calculated results."""

import pytest

from fieldops.plans import dashboard, fact_builds, findings, views
from fieldops.sources.schemas import SCHEMAS
from tests.support import assert_same_rows, write_tables


def _rows(table: str, columns: str, *rows: tuple) -> list[dict]:
    column_names = [SCHEMAS[table].names[0], *columns.split()]
    return [dict(zip(column_names, row, strict=True)) for row in rows]


@pytest.fixture(scope="module")
def worked(tmp_path_factory) -> str:
    """Write a small test dataset and return its location.

    C4 and E4 have no fact rows, C9 and E9 are orphan foreign keys, and E1 and E2 are
    fictional engineers with the same name.
    """
    return write_tables(
        tmp_path_factory.mktemp("worked"),
        dim_customers=_rows(
            "dim_customers",
            "region customer_type",
            ("C1", "London", "Residential"),
            ("C2", "London", "Business"),
            ("C3", "Wales", "Residential"),
            ("C4", "Scotland", "Residential"),
        ),
        dim_engineers=_rows(
            "dim_engineers",
            "engineer_name region team",
            ("E1", "Sam Lee", "London", "Repair"),
            ("E2", "Sam Lee", "London", "Repair"),
            ("E3", "Jo Kay", "Wales", "Field Ops"),
            ("E4", "Al Roe", "Wales", "Provisioning"),
        ),
        fact_orders=_rows(
            "fact_orders",
            "customer_id order_date_id order_type status sla_breached",
            ("O1", "C1", 20240105, "Repair", "Completed", False),
            ("O2", "C1", 20240120, "Repair", "Completed", True),
            ("O3", "C2", 20240301, "Repair", "Completed", False),
            ("O4", "C2", 20250110, "Repair", "Pending", False),
            ("O5", "C3", 20240229, "Upgrade", "Cancelled", False),
            ("O6", "C9", 20260101, "Repair", "Completed", True),
            ("O7", "C1", 20240210, "Upgrade", "Completed", None),
            (None, "C1", 20240211, "Upgrade", "Completed", False),
        ),
        fact_fault_tickets=_rows(
            "fact_fault_tickets",
            "customer_id engineer_id reported_date_id resolution_time_hours repeat_fault",
            ("TCK1", "C1", "E1", 20240101, 10.2, False),
            ("TCK2", "C1", "E2", 20240102, 10.3, True),
            ("TCK3", "C2", "E3", 20251231, 72.0, False),
            ("TCK4", "C2", "E3", 20240228, 24.0, True),
            ("TCK5", "C2", "E3", 20240601, None, None),
            ("TCK6", "C9", "E9", 20240701, 23.9, False),
        ),
        fact_engineer_visits=_rows(
            "fact_engineer_visits",
            "engineer_id visit_status travel_time_minutes",
            ("X1", "E1", "Completed", 5),
            ("X2", "E1", "Missed", 10),
            ("X3", "E2", "Rescheduled", 20),
            ("X4", "E2", "Cancelled", 90),
            ("X5", "E3", "Completed", None),
            ("X6", "E9", "Missed", 30),
        ),
    )


def test_sla_rates_are_null_without_completions_and_need_not_sum_to_100(spark, worked):
    assert_same_rows(
        views.vw_sla_compliance(spark, worked),
        [
            ("London", "Repair", 4, 3, 1, 33.33, 66.67),
            ("London", "Upgrade", 1, 2, 0, 0.0, 50.0),
            ("Wales", "Upgrade", 1, 0, 0, None, None),
            (None, "Repair", 1, 1, 1, 100.0, 0.0),
        ],
    )


def test_same_name_engineers_are_grouped_and_mean_rounds_half_up(spark, worked):
    assert_same_rows(
        views.vw_engineer_fault_performance(spark, worked),
        [
            ("Sam Lee", "London", "Repair", 2, 10.3, 10.2, 10.3, 1),
            ("Jo Kay", "Wales", "Field Ops", 3, 48.0, 24.0, 72.0, 1),
            (None, None, None, 1, 23.9, 23.9, 23.9, 0),
        ],
    )


def test_running_total_starts_with_undated_orders_and_spans_years(spark, worked):
    assert_same_rows(
        views.vw_monthly_order_trend(spark, worked),
        [
            (None, None, None, "Repair", 1, 1),
            (2024, 1, "January", "Repair", 2, 3),
            (2024, 3, "March", "Repair", 1, 4),
            (2025, 1, "January", "Repair", 1, 5),
            (2024, 2, "February", "Upgrade", 2, 2),
        ],
    )


def test_visit_count_and_travel_time_include_cancelled_visits(spark, worked):
    assert_same_rows(
        views.vw_engineer_visit_performance(spark, worked),
        [
            ("Sam Lee", "London", "Repair", 4, 1, 1, 1, 25.0, 31.3),
            ("Jo Kay", "Wales", "Field Ops", 1, 1, 0, 0, 100.0, None),
            (None, None, None, 1, 0, 1, 0, 0.0, 30.0),
        ],
    )


def test_repeat_rate_denominator_includes_null_flags(spark, worked):
    assert_same_rows(
        views.vw_repeat_fault_rate(spark, worked),
        [
            ("London", "Residential", 2, 1, 50.0, 10.3),
            ("London", "Business", 3, 1, 33.33, 48.0),
            (None, None, 1, 0, 0.0, 23.9),
        ],
    )


def test_sla_kpis_include_averaged_and_pooled_rates(spark, worked):
    assert_same_rows(dashboard.sla_kpis(spark, worked), [(7, 2, 44.44, 33.33)])


def test_headline_findings_never_select_null_region(spark, worked):
    expected = [("London", 33.33, "Repair", 28.1, 33.33)]
    assert_same_rows(findings.headline_findings(spark, worked), expected)


def test_all_orders_breach_rate_groups_by_column(spark, worked):
    rates_df = findings.all_orders_breach_rate(spark, worked, by=["order_type"])
    assert_same_rows(rates_df, [("Repair", 40.0), ("Upgrade", 0.0)])


def test_year_filter_preserves_running_total(spark, worked):
    trend_df = dashboard.order_trend_series(spark, worked, first_year=2025)
    assert_same_rows(trend_df, [("2025-01", "Repair", 1, 5)])


def test_slicer_accepts_single_value(spark, worked):
    slice_df = dashboard.slice_by_team(spark, worked, teams="Field Ops")
    assert_same_rows(slice_df, [("Jo Kay", "Wales", "Field Ops", 3, 48.0, 1, 100.0)])


def test_empty_slice_still_returns_kpi_cards(spark, worked):
    slice_df = dashboard.slice_by_region(spark, worked, regions=["Scotland"])
    assert_same_rows(slice_df, [("cards", None, 0, 0, None, None)])


def test_resolved_date_advances_one_day_per_full_24_hours(spark, worked):
    resolved_df = fact_builds.derive_resolved_date(spark, worked).orderBy("ticket_id")
    date_keys = [row.resolved_date_id for row in resolved_df.collect()]
    assert date_keys == [20240101, 20240102, 20260103, 20240229, None, 20240701]


def test_repeat_flags_differ_between_ticket_number_and_date_ordering(spark, worked):
    flags = fact_builds.flag_repeat_faults(spark, worked).collect()
    assert {row.ticket_id for row in flags if row.is_repeat} == {"TCK2", "TCK4", "TCK5"}
    assert {row.ticket_id for row in flags if row.is_repeat_by_date} == {
        "TCK2",
        "TCK3",
        "TCK5",
    }
