import math
from collections import Counter

import pandas as pd
import pytest

from fieldops import domain
from fieldops.plans import audits
from fieldops.sources.schemas import STAR, get_primary_key
from fieldops.synthesis import parents, stand_ins, tables
from tests.support import DAYS, key_of_day, read_records, session_settings

SYNTHETIC_TABLE_GENERATORS = {
    "dim_customers": (stand_ins.synth_customers, "CUST%05d"),
    "dim_engineers": (stand_ins.synth_engineers, "ENG%04d"),
    "dim_exchanges": (stand_ins.synth_exchanges, "EXC%03d"),
    "fact_orders": (stand_ins.synth_orders, "ORD%06d"),
    "fact_fault_tickets": (stand_ins.synth_fault_tickets, "TCK%06d"),
    "fact_engineer_visits": (stand_ins.synth_engineer_visits, "VIS%06d"),
}
VISIT_STATUS_MIX = {
    "Completed": 0.7,
    "Missed": 0.1,
    "Rescheduled": 0.15,
    "Cancelled": 0.05,
}
DATE_KEYS = [key_of_day(day) for day in DAYS]
HOURS = [tenths / 10 for tenths in range(10, 721)]


@pytest.fixture(scope="module")
def made(spark, sample) -> dict[str, pd.DataFrame]:
    return {
        name: job(spark, sample).toArrow().to_pandas()
        for name, (job, _) in SYNTHETIC_TABLE_GENERATORS.items()
    }


def ids(location: str, table: str) -> set[str]:
    return {row[get_primary_key(table)] for row in read_records(location, table)}


def assert_shares(values, expected_shares: dict) -> None:
    """Assert only expected values occur, each within five standard errors plus two rows of its share."""
    counts = Counter(values)
    assert counts.keys() <= expected_shares.keys()
    for value, share in expected_shares.items():
        tolerance = 5 * math.sqrt(counts.total() * share * (1 - share)) + 2
        assert counts[value] == pytest.approx(
            counts.total() * share, abs=tolerance
        ), value


def assert_uniform(values, choices) -> None:
    """Assert values are uniformly distributed over the choices, grouped into at most ten bins."""
    bins = {
        choice: index * 10 // len(choices)
        for index, choice in enumerate(sorted(choices))
    }
    shares = {
        bin_id: size / len(bins) for bin_id, size in Counter(bins.values()).items()
    }
    assert_shares((bins[value] for value in values), shares)


@pytest.mark.parametrize("table", SYNTHETIC_TABLE_GENERATORS)
def test_synthetic_table_matches_source_row_count_and_columns(made, sample, table):
    pdf = made[table]
    id_format = SYNTHETIC_TABLE_GENERATORS[table][1]
    numbers = range(1, len(read_records(sample, table)) + 1)
    assert list(pdf.columns) == STAR[table].names
    assert sorted(pdf[get_primary_key(table)]) == sorted(
        id_format % number for number in numbers
    )
    nullable_columns = {"actual_completion_days", "order_id", "ticket_id"}
    assert set(pdf.columns[pdf.isna().any()]) <= nullable_columns


def test_dimensions_match_expected_distributions(made):
    customers = made["dim_customers"]
    engineers = made["dim_engineers"]
    exchanges = made["dim_exchanges"]
    for pdf in (
        customers,
        engineers,
        exchanges,
        customers[customers.customer_type == "Business"],
    ):
        assert_uniform(pdf.region, domain.REGIONS)
    assert_shares(customers.customer_type, {"Residential": 0.8, "Business": 0.2})
    assert customers.postcode.str.fullmatch(r"[A-Z]{2}\d\d? \d[A-Z]{2}").all()
    assert_uniform(engineers.team, domain.TEAMS)
    assert set(engineers.experience_years) == set(range(1, 21))
    assert exchanges.exchange_name.str.fullmatch(r"\w+ Exchange").all()
    assert (exchanges.exchange_name != exchanges.city + " Exchange").any()


@pytest.mark.parametrize("table", ["fact_orders", "fact_fault_tickets"])
def test_foreign_keys_are_uniform_over_source_dimensions(made, sample, table):
    for dimension in ("dim_customers", "dim_exchanges", "dim_engineers"):
        assert_uniform(made[table][get_primary_key(dimension)], ids(sample, dimension))
    assert_uniform(made[table].filter(like="date_id").iloc[:, 0], DATE_KEYS)


def test_orders_satisfy_sla_rule(made):
    orders = made["fact_orders"]
    assert_shares(orders.status, {"Completed": 0.75, "Pending": 0.15, "Cancelled": 0.1})
    assert_uniform(orders.order_type, domain.ORDER_TYPES)
    assert_uniform(orders.sla_target_days, (1, 2, 3, 5, 7))
    delay = orders.actual_completion_days - orders.sla_target_days
    assert delay.notna().equals(orders.status == "Completed")
    assert orders.sla_breached.equals(delay > 0)
    assert orders.actual_completion_days.min() == 1
    late_shares = dict.fromkeys(range(1, 6), 0.04)
    assert_shares(
        delay[orders.sla_target_days > 1].dropna(), {-1: 0.4, 0: 0.4} | late_shares
    )


def test_first_ticket_per_customer_is_never_a_repeat(made):
    tickets = made["fact_fault_tickets"].sort_values("ticket_id")
    has_prior_ticket = tickets.duplicated("customer_id")
    assert not tickets.repeat_fault[~has_prior_ticket].any()
    assert_shares(tickets.repeat_fault[has_prior_ticket], {True: 0.3, False: 0.7})
    assert_uniform(tickets.fault_type, domain.FAULT_TYPES)
    assert_uniform(tickets.resolution_time_hours, HOURS)


def test_visits_reference_exactly_one_source_order_or_ticket(made, sample):
    visits = made["fact_engineer_visits"]
    assert visits.order_id.isna().equals(visits.ticket_id.notna())
    assert_shares(visits.order_id.notna(), {True: 0.55, False: 0.45})
    assert_uniform(visits.order_id.dropna(), ids(sample, "fact_orders"))
    assert_uniform(visits.ticket_id.dropna(), ids(sample, "fact_fault_tickets"))
    assert set(visits.engineer_id) == ids(sample, "dim_engineers")
    assert set(visits.scheduled_date_id) == set(DATE_KEYS)
    assert set(visits.travel_time_minutes) == set(range(5, 91))
    assert_shares(visits.visit_status, VISIT_STATUS_MIX)
    assert_uniform(visits.appointment_slot, domain.APPOINTMENT_SLOTS)
    assert_uniform(
        visits.visit_outcome[visits.visit_status == "Missed"], domain.VISIT_OUTCOMES
    )


def test_seed_determines_rows_regardless_of_partitioning(
    spark, messy, request, monkeypatch
):
    baseline_rows = set(stand_ins.synth_fault_tickets(spark, messy).collect())
    assert (
        set(stand_ins.synth_fault_tickets(spark, messy, seed=1).collect())
        != baseline_rows
    )

    request.getfixturevalue("as_if_large")
    monkeypatch.setattr(parents, "MAX_BROADCAST_KEYS", 0)
    monkeypatch.setattr(tables, "_ROWS_PER_TASK", 9)
    with session_settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        assert (
            set(stand_ins.synth_fault_tickets(spark, messy).collect()) == baseline_rows
        )


def test_synthetic_warehouse_passes_all_audits(spark, tmp_path, small_sample):
    warehouse_path = str(tmp_path)
    counts = stand_ins.synth_star_schema(spark, small_sample, warehouse_path).collect()
    assert [row.row_count for row in counts] == [
        len(read_records(small_sample, t)) for t in STAR
    ]
    assert audits.audit_business_rules(spark, warehouse_path).isEmpty()
    assert audits.audit_category_values(spark, warehouse_path).isEmpty()
    fk_results = audits.audit_foreign_keys(spark, warehouse_path).collect()
    assert {row.column_name for row in fk_results if row.orphan_rows} <= {
        "resolved_date_id"
    }


def test_resampled_columns_cover_each_source_key_once(spark, messy):
    def resample_and_check_keys(job, table: str) -> pd.DataFrame:
        pdf = job(spark, messy).toArrow().to_pandas()
        assert sorted(pdf[get_primary_key(table)]) == sorted(ids(messy, table))
        return pdf

    timings = resample_and_check_keys(
        stand_ins.redraw_ticket_timings, "fact_fault_tickets"
    )
    assert_uniform(timings.reported_date_id, DATE_KEYS)
    assert_uniform(timings.resolution_time_hours, HOURS)
    categories = resample_and_check_keys(
        stand_ins.redraw_visit_categories, "fact_engineer_visits"
    )
    assert_shares(categories.visit_status, VISIT_STATUS_MIX)
    assert_uniform(categories.appointment_slot, ["AM", "PM", "All Day"])
    order_customers = resample_and_check_keys(
        stand_ins.redraw_order_customers, "fact_orders"
    )
    assert_uniform(order_customers.customer_id, ids(messy, "dim_customers"))
    visit_jobs = resample_and_check_keys(
        stand_ins.redraw_visit_jobs, "fact_engineer_visits"
    )
    assert visit_jobs.order_id.isna().equals(visit_jobs.ticket_id.notna())
    assert_shares(visit_jobs.order_id.notna(), {True: 0.55, False: 0.45})
    assert set(visit_jobs.order_id.dropna()) <= set(ids(messy, "fact_orders"))
    assert set(visit_jobs.ticket_id.dropna()) <= set(ids(messy, "fact_fault_tickets"))
