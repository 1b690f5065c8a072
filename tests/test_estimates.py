"""Tests that sketches and samples stay within their documented error bounds."""

from collections import Counter

import pytest

from fieldops.plans import estimates
from fieldops.plans.visits import visit_audit_sample
from tests.brute_force import read_deduplicated
from tests.support import as_tuples, query_duckdb, session_settings, write_tables


@pytest.fixture(scope="module")
def many_customers(tmp_path_factory) -> str:
    """Write tickets for more customers than a sketch counts exactly, some near the frequency cutoff."""
    counts = {"HOT": 20_000, "JUST_IN": 130, "JUST_OUT": 59} | {
        f"C{n}": 1 for n in range(40_000)
    }
    customers = (customer for customer, count in counts.items() for _ in range(count))
    date_keys = (20240101, 20240201)
    tickets = [
        {
            "ticket_id": f"TCK{n}",
            "customer_id": customer,
            "reported_date_id": date_keys[n % 2],
        }
        for n, customer in enumerate(customers)
    ]
    return write_tables(tmp_path_factory.mktemp("many"), fact_fault_tickets=tickets)


@pytest.mark.parametrize("tables", ["messy", "many_customers"])
def test_distinct_customer_estimates_are_within_five_percent(
    spark, request, as_if_large, tables
):
    location = request.getfixturevalue(tables)
    exact_counts = query_duckdb(
        location,
        """
        SELECT region, year, month, count(*), count(DISTINCT customer_id)
        FROM fact_fault_tickets
        JOIN dim_date ON date_id = reported_date_id
        LEFT JOIN dim_exchanges USING (exchange_id)
        WHERE customer_id IS NOT NULL
        GROUP BY region, year, ROLLUP (month)
        """,
    )
    result = estimates.approx_affected_customers(spark, location)
    actual = {row[:3]: row[3:] for row in result.collect()}
    assert len(actual) == len(exact_counts)
    for *group_key, n_rows, n_customers in as_tuples(exact_counts):
        assert actual[tuple(group_key)] == (
            n_rows,
            pytest.approx(n_customers, rel=0.05, abs=2),
        )


def test_finds_frequent_customers_at_high_cardinality(spark, many_customers):
    actual = sorted(
        estimates.approx_frequent_fault_customers(spark, many_customers).collect()
    )
    assert as_tuples(actual) == [
        ("HOT", pytest.approx(20_000, abs=60), 60_189),
        ("JUST_IN", pytest.approx(130, abs=60), 60_189),
    ]


def test_empty_input_returns_no_frequent_customers(spark, tmp_path):
    assert (
        estimates.approx_frequent_fault_customers(
            spark, write_tables(tmp_path)
        ).collect()
        == []
    )


@pytest.mark.parametrize("tables", ["messy", "sample"])
def test_travel_percentiles_are_within_rank_error_bound(
    spark, request, as_if_large, tables
):
    location = request.getfixturevalue(tables)
    groups = query_duckdb(
        location,
        """
        SELECT region, team, list(travel_time_minutes)
        FROM fact_engineer_visits LEFT JOIN dim_engineers USING (engineer_id)
        WHERE travel_time_minutes IS NOT NULL
        GROUP BY ALL
        """,
    )
    result = estimates.approx_travel_percentiles(spark, location)
    actual = {row[:2]: row[2:] for row in result.collect()}
    assert len(actual) == len(groups)
    for region, team, minutes in as_tuples(groups):
        count, *percentiles = actual[region, team]
        assert count == len(minutes)
        for p, value in zip((0.5, 0.9, 0.99), percentiles, strict=True):
            assert value in minutes
            assert sum(m < value for m in minutes) <= (p + 0.005) * count + 1
            assert sum(m <= value for m in minutes) >= (p - 0.005) * count - 1


def test_audit_sample_selects_up_to_five_completed_visits_per_engineer(spark, messy):
    eligible = {
        visit["visit_id"]: visit["engineer_id"]
        for visit in read_deduplicated(messy, "fact_engineer_visits")
        if visit["visit_status"] == "Completed" and visit["engineer_id"] is not None
    }
    sampled = visit_audit_sample(spark, messy).collect()
    assert len({row.visit_id for row in sampled}) == len(sampled)
    assert all(eligible[row.visit_id] == row.engineer_id for row in sampled)
    for engineer_id, n_completed in Counter(eligible.values()).items():
        stratum = [row for row in sampled if row.engineer_id == engineer_id]
        assert sorted(row.draw_no for row in stratum) == list(
            range(1, min(n_completed, 5) + 1)
        )
        assert sum(row.weight for row in stratum) == pytest.approx(n_completed)


def test_audit_sample_depends_on_seed_but_not_partitioning(spark, messy):
    sampled = set(visit_audit_sample(spark, messy).collect())
    with session_settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        assert set(visit_audit_sample(spark, messy).collect()) == sampled
    assert set(visit_audit_sample(spark, messy, seed=1).collect()) != sampled


def test_audit_sample_is_uniform(spark, tmp_path):
    visits = [
        {
            "visit_id": f"VIS{n:06d}",
            "engineer_id": f"ENG{n // 10}",
            "visit_status": "Completed",
        }
        for n in range(10_000)
    ]
    sampled = visit_audit_sample(
        spark, write_tables(tmp_path, fact_engineer_visits=visits)
    ).collect()
    counts_by_position = Counter(row.visit_id[-1] for row in sampled)
    assert list(counts_by_position.values()) == [pytest.approx(500, abs=80)] * 10


def test_small_share_returns_all_qualifying_customers_or_raises(spark, many_customers):
    actual = estimates.approx_frequent_fault_customers(
        spark, many_customers, share=0.000016
    )
    assert actual.count() == 40_003
    with pytest.raises(ValueError, match="share must be from 0.000015"):
        estimates.approx_frequent_fault_customers(spark, many_customers, share=0.00001)
