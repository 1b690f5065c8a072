"""Test proposed reassignments of conflicting appointments against the engineers' schedules."""

from collections import Counter, defaultdict

import pytest

from fieldops.operators import scheduling
from fieldops.plans.visits import rebalance_visit_assignments
from tests.brute_force import read_deduplicated
from tests.support import DAYS, assert_same_rows, key_of_day, read_records, write_tables

HALF_DAYS_BY_SLOT = {
    "AM": ["morning"],
    "PM": ["afternoon"],
    "All Day": ["morning", "afternoon"],
}


def read_engineer_schedules(location: str) -> dict[tuple, dict[str, str]]:
    """Return a mapping of visit ID to appointment slot for each engineer and day."""
    date_keys = set(map(key_of_day, DAYS))
    schedules = defaultdict(dict)
    for visit in read_deduplicated(location, "fact_engineer_visits"):
        engineer = visit["engineer_id"]
        date_key = visit["scheduled_date_id"]
        slot = visit["appointment_slot"]
        if (
            engineer
            and date_key in date_keys
            and slot in HALF_DAYS_BY_SLOT
            and visit["visit_status"] != "Cancelled"
        ):
            schedules[engineer, date_key][visit["visit_id"]] = slot
    return schedules


def has_slot_conflict(slots) -> bool:
    half_days = [half_day for slot in slots for half_day in HALF_DAYS_BY_SLOT[slot]]
    return len(half_days) > len(set(half_days))


@pytest.mark.parametrize("tables", ["messy", "sample"])
def test_resolves_conflicts_with_minimum_moves_and_reassigns_when_possible(
    spark, request, as_if_large, tables
):
    location = request.getfixturevalue(tables)
    schedules = read_engineer_schedules(location)
    pool_by_engineer = {
        row["engineer_id"]: (row["region"], row["team"])
        for row in read_records(location, "dim_engineers")
        if None not in (row["region"], row["team"])
    }
    retained_counts = (
        2 if {"AM", "PM"} <= set(schedule.values()) else 1
        for schedule in schedules.values()
    )
    min_moves = sum(map(len, schedules.values())) - sum(retained_counts)

    moves = rebalance_visit_assignments(spark, location).collect()

    assert len(moves) == min_moves
    for move in moves:
        slot = schedules[move.engineer_id, move.scheduled_date_id].pop(move.visit_id)
        if move.outcome == "reassigned":
            assert (
                pool_by_engineer[move.proposed_engineer_id]
                == pool_by_engineer[move.engineer_id]
            )
            schedules[move.proposed_engineer_id, move.scheduled_date_id][
                move.visit_id
            ] = slot
    assert not any(
        has_slot_conflict(schedule.values()) for schedule in schedules.values()
    )

    for move in (move for move in moves if move.outcome != "reassigned"):
        pool = pool_by_engineer.get(move.engineer_id)
        assert move.outcome == ("no_free_colleague" if pool else "no_pool")
        for candidate in (
            engineer
            for engineer in pool_by_engineer
            if pool_by_engineer[engineer] == pool
        ):
            booked_slots = schedules[candidate, move.scheduled_date_id].values()
            assert has_slot_conflict([*booked_slots, move.appointment_slot])


def test_assigns_to_partially_booked_engineers_when_idle_capacity_is_exhausted(
    spark, tmp_path
):
    slots = {
        "BUSY": ["AM", "PM"] * 3,
        "IDLE": [],
        "MORNING": ["AM"],
        "AFTERNOON": ["PM"],
    }
    engineers = [
        {"engineer_id": name, "region": "Wales", "team": "Repair"} for name in slots
    ]
    bookings = [
        {"engineer_id": name, "appointment_slot": s}
        for name in slots
        for s in slots[name]
    ]
    visits = [
        booking | {"visit_id": f"VIS{n}", "scheduled_date_id": 20240501}
        for n, booking in enumerate(bookings)
    ]
    location = write_tables(
        tmp_path, dim_engineers=engineers, fact_engineer_visits=visits
    )

    moves_df = rebalance_visit_assignments(spark, location)

    assert_same_rows(
        moves_df.select("proposed_engineer_id", "appointment_slot"),
        [("IDLE", "AM"), ("IDLE", "PM"), ("MORNING", "PM"), ("AFTERNOON", "AM")],
    )


def test_balances_reassignments_and_skips_engineer_with_high_travel_time(
    spark, tmp_path
):
    engineers = [
        {"engineer_id": f"E{n}", "region": "Wales", "team": "Repair"} for n in range(8)
    ]
    history = [(f"E{n}", DAYS[-1], 300 if n == 7 else 20) for n in range(1, 8)]
    double_booked = [("E0", day, 20) for day in DAYS[:120] for _ in range(2)]
    visits = [
        {
            "visit_id": f"VIS{n}",
            "engineer_id": engineer,
            "scheduled_date_id": key_of_day(day),
            "appointment_slot": "AM",
            "travel_time_minutes": minutes,
        }
        for n, (engineer, day, minutes) in enumerate(history + double_booked)
    ]
    location = write_tables(
        tmp_path, dim_engineers=engineers, fact_engineer_visits=visits
    )

    moves = rebalance_visit_assignments(spark, location).collect()

    assignment_counts = Counter(move.proposed_engineer_id for move in moves)
    assert assignment_counts.total() == 120 and not assignment_counts.keys() & {
        None,
        "E0",
        "E7",
    }
    assert len(assignment_counts) >= 5 and max(assignment_counts.values()) < 60


def test_selects_best_candidate_from_large_pool_on_every_day(spark, tmp_path):
    engineers = [
        {"engineer_id": f"E{n}", "region": "Wales", "team": "Repair"}
        for n in range(200)
    ]
    history = [(f"E{n}", DAYS[-1], 10 if n == 137 else 60) for n in range(1, 200)]
    double_booked = [("E0", day, 60) for day in DAYS[:30] for _ in range(2)]
    visits = [
        {
            "visit_id": f"VIS{n}",
            "engineer_id": engineer,
            "scheduled_date_id": key_of_day(day),
        }
        | {"appointment_slot": "AM", "travel_time_minutes": minutes}
        for n, (engineer, day, minutes) in enumerate(history + double_booked)
    ]
    location = write_tables(
        tmp_path, dim_engineers=engineers, fact_engineer_visits=visits
    )

    moves_df = rebalance_visit_assignments(spark, location)

    assert_same_rows(moves_df.select("proposed_engineer_id"), [("E137",)] * 30)


def write_pool_with_conflicts(
    folder, engineers: int, days: int, busy: range = range(0)
) -> str:
    """Write an engineer pool in which E0 is double-booked each day.

    Only the ``busy`` engineers and the next one after them have short travel times.
    """
    engineer_rows = [
        {"engineer_id": f"E{n}", "region": "Wales", "team": "A"}
        for n in range(engineers)
    ]
    history = [
        (n, DAYS[-1], 480 if n > len(busy) + 1 else n) for n in range(1, engineers)
    ]
    bookings = [(n, day, None) for day in DAYS[:days] for n in (0, 0, *busy)]
    visits = [
        {
            "visit_id": f"VIS{n}",
            "engineer_id": f"E{engineer}",
            "scheduled_date_id": key_of_day(day),
        }
        | {"appointment_slot": "AM", "travel_time_minutes": minutes}
        for n, (engineer, day, minutes) in enumerate(history + bookings)
    ]
    return write_tables(
        folder, dim_engineers=engineer_rows, fact_engineer_visits=visits
    )


def test_selects_best_available_candidate_when_higher_ranked_are_busy(spark, tmp_path):
    location = write_pool_with_conflicts(
        tmp_path, engineers=200, days=10, busy=range(1, 41)
    )
    moves_df = rebalance_visit_assignments(spark, location)
    assert_same_rows(moves_df.select("proposed_engineer_id"), [("E41",)] * 10)


def test_large_pool_is_not_materialized_per_conflict_day(spark, tmp_path, monkeypatch):
    original_materialize = scheduling.materialize
    row_counts = []

    def spy_materialize(df):
        materialized_df = original_materialize(df)
        row_counts.append(materialized_df.count())
        return materialized_df

    monkeypatch.setattr(scheduling, "materialize", spy_materialize)
    location = write_pool_with_conflicts(tmp_path, engineers=1000, days=50)

    assert rebalance_visit_assignments(spark, location).count() == 50
    assert max(row_counts) <= len(read_records(location, "fact_engineer_visits"))
