"""Build engineers' daily schedules and reassign conflicting bookings to available engineers.

To avoid a cross join, visits and available engineers are ranked separately within each pool
(region and team) and day, then joined on rank. Only viable candidates are generated, so the work
scales with the number of conflicts rather than with engineers times days.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    avg,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    isnull,
    least,
    lit,
    pmod,
    sequence,
    size,
    try_divide,
    try_mod,
    when,
    xxhash64,
)

from fieldops.domain import APPOINTMENT_SLOTS
from fieldops.functions import is_true
from fieldops.functions.keys import VISIT_KEY
from fieldops.operators.calendar import inner_join_calendar
from fieldops.operators.joins import look_up, avoid_broadcast_if_large
from fieldops.operators.sequences import OrderedGroups
from fieldops.operators.skew import get_shuffle_partitions
from fieldops.sources.scratch import materialize, release

ENGINEER_DAY_KEY = ["engineer_id", "scheduled_date_id"]
POOL_KEY = ["region", "team"]
_POOL_DAY_KEY = [*POOL_KEY, "scheduled_date_id"]
_MOVE_COUNT_COLUMNS = ["moves", "am_moves", "all_day_moves"]

# Travel times outside this range are placeholder values, not real measurements.
PLAUSIBLE_TRAVEL_MINUTES = (1, 480)
# An engineer's assignment cost is their travel time, normalised to a pool mean of 1, plus weighted
# penalties for their usual workload and their offset in the day's rota. The rota balances work
# across engineers with similar costs, and is weighted above workload so that the same idle
# engineer is not chosen every day.
LOAD_WEIGHT = 0.1
ROTA_WEIGHT = 0.45
_ROTA_STEPS_PER_VISIT = 6
_RANGE_CHUNK_SIZE = 4096


def bookings(visits: DataFrame, calendar: DataFrame) -> DataFrame:
    """Return non-cancelled visits that have an engineer, a valid slot and a calendar date."""
    booked_visits = visits.filter(
        col("engineer_id").isNotNull()
        & col("appointment_slot").isin(*APPOINTMENT_SLOTS)
        & ~col("visit_status").eqNullSafe("Cancelled")
    )
    return inner_join_calendar(booked_visits, calendar, "scheduled_date_id")


def reassign_conflicting_bookings(
    booked_visits: DataFrame, engineers: DataFrame
) -> DataFrame:
    """Return one row per booking that must move to resolve a conflict, with any proposed engineer."""
    materialized_visits = materialize(
        booked_visits.select(
            "visit_id", *ENGINEER_DAY_KEY, "appointment_slot", "travel_time_minutes"
        )
    )
    booked_visits = materialized_visits.withColumn(
        "visit_no", VISIT_KEY.number("visit_id")
    )
    schedules = materialize(_build_daily_schedules(booked_visits))
    roster = materialize(_build_roster(engineers, schedules))
    busy = materialize(_get_booked_days(schedules, roster))
    demand = materialize(_compute_reassignment_demand(busy, roster))
    pool_days = materialize(_with_search_depth(demand, busy))
    candidates = materialize(_find_candidates(pool_days, roster, busy))
    ranked_candidates = materialize(_rank_candidates(candidates, roster))
    displaced = materialize(
        _find_displaced_bookings(booked_visits, schedules, engineers)
    )
    release(materialized_visits, schedules, roster, busy, demand, candidates)

    slot_groups = OrderedGroups.of(
        displaced, [*_POOL_DAY_KEY, "appointment_slot"], ["visit_no"]
    )
    ranked_visits = slot_groups.with_count("turn").rows
    requests = look_up(
        ranked_visits, pool_days, _POOL_DAY_KEY, row_id=["visit_no"], probe=displaced
    )
    outcome = (
        when(col("proposed_engineer_id").isNotNull(), "reassigned")
        .when(col("region").isNull() | col("team").isNull(), "no_pool")
        .otherwise("no_free_colleague")
    )
    return (
        _with_offer_key(requests)
        .join(
            _hint_join_by_row_count(ranked_candidates),
            [*_POOL_DAY_KEY, "free", "offer_no"],
            "left",
        )
        .select(
            "visit_id",
            "scheduled_date_id",
            "appointment_slot",
            *POOL_KEY,
            "engineer_id",
            "proposed_engineer_id",
            "expected_travel_minutes",
            outcome.alias("outcome"),
        )
    )


def _hint_join_by_row_count(table: DataFrame) -> DataFrame:
    return avoid_broadcast_if_large(table, table.count())


def _build_daily_schedules(booked_visits: DataFrame) -> DataFrame:
    """Aggregate retained visits, excess bookings per slot and travel time by engineer and day.

    The first AM and first PM bookings are retained, which minimises reassignments. The first
    All Day booking is retained only if the day has no AM or PM booking.
    """

    def first_visit_in(slot: str) -> Column:
        return F.min(when(col("appointment_slot") == slot, col("visit_no")))

    def count_excess(slot: str, retained_visit: Column) -> Column:
        return count_if(
            col("appointment_slot") == slot
        ) - retained_visit.isNotNull().cast("int")

    am = first_visit_in("AM")
    pm = first_visit_in("PM")
    all_day = when(am.isNull() & pm.isNull(), first_visit_in("All Day"))
    minutes = col("travel_time_minutes")
    valid_minutes = when(minutes.between(*PLAUSIBLE_TRAVEL_MINUTES), minutes)
    free_slot = when(am.isNull() & pm.isNotNull(), "AM").when(
        am.isNotNull() & pm.isNull(), "PM"
    )
    return (
        booked_visits.groupBy(ENGINEER_DAY_KEY)
        .agg(
            array_compact(array(am, pm, all_day)).alias("staying"),
            free_slot.alias("free"),
            count_excess("AM", am).alias("am_moves"),
            count_excess("PM", pm).alias("pm_moves"),
            count_excess("All Day", all_day).alias("all_day_moves"),
            count(valid_minutes).alias("journeys"),
            F.sum(valid_minutes).alias("minutes"),
        )
        .withColumn("moves", col("am_moves") + col("pm_moves") + col("all_day_moves"))
    )


def _find_displaced_bookings(
    booked_visits: DataFrame, schedules: DataFrame, engineers: DataFrame
) -> DataFrame:
    days = schedules.filter(col("moves") > 0).select(*ENGINEER_DAY_KEY, "staying")
    conflicts = days.join(
        _hint_join_by_row_count(engineers.select("engineer_id", *POOL_KEY)),
        "engineer_id",
        "left",
    )
    return (
        look_up(
            booked_visits,
            conflicts,
            ENGINEER_DAY_KEY,
            ["visit_id"],
            how="inner",
            table_rows=days.count(),
        )
        .filter(~array_contains("staying", col("visit_no")))
        .drop("staying", "travel_time_minutes")
    )


def _build_roster(engineers: DataFrame, schedules: DataFrame) -> DataFrame:
    """Return the rota position (``seat``) and assignment ``cost`` of each engineer in a pool.

    The cost combines mean travel time and workload, both relative to the pool average. ``rank``
    orders a pool's engineers by ascending cost, with the full rota penalty applied to everyone.
    """
    engineer_stats = schedules.groupBy("engineer_id").agg(
        F.sum(size("staying")).alias("load"),
        try_divide(F.sum("minutes"), F.sum("journeys")).alias("travel"),
    )
    pool_members = engineers.select("engineer_id", *POOL_KEY).dropna()
    member_stats = materialize(
        pool_members.join(engineer_stats, "engineer_id", "left").fillna(0, "load")
    )
    pool_stats = member_stats.groupBy(POOL_KEY).agg(
        avg("load").alias("pool_load"), avg("travel").alias("pool_travel")
    )
    rota = (
        OrderedGroups.of(member_stats, POOL_KEY, ["engineer_id"], probe=pool_members)
        .with_count("seat")
        .rows
    )

    def ratio_to_pool_mean(name: str) -> Column:
        return coalesce(try_divide(name, f"pool_{name}"), lit(1.0))

    costs = materialize(
        look_up(
            rota, pool_stats, POOL_KEY, row_id=["engineer_id"], probe=pool_members
        ).select(
            "engineer_id",
            *POOL_KEY,
            "seat",
            coalesce("travel", "pool_travel").alias("expected_travel_minutes"),
            (
                ratio_to_pool_mean("travel") + LOAD_WEIGHT * ratio_to_pool_mean("load")
            ).alias("cost"),
        )
    ).withColumn("out_of_turn", col("cost") + ROTA_WEIGHT)
    ranked = OrderedGroups.of(costs, POOL_KEY, ["out_of_turn", "seat"]).with_count(
        "rank"
    )
    return ranked.rows.drop("out_of_turn")


def _get_booked_days(schedules: DataFrame, roster: DataFrame) -> DataFrame:
    """Return each rostered engineer's booked days, identifying them by ``seat`` and ``rank``."""
    days = schedules.select(*ENGINEER_DAY_KEY, "free", *_MOVE_COUNT_COLUMNS)
    positions = _hint_join_by_row_count(
        roster.select("engineer_id", *POOL_KEY, "seat", "rank")
    )
    return days.join(positions, "engineer_id").drop("engineer_id")


def _compute_reassignment_demand(busy: DataFrame, roster: DataFrame) -> DataFrame:
    """Count the visits to reassign for each pool and day with a conflict.

    Also returns the pool size (``seats``) and the number of engineers with no bookings (``idle``).
    """
    pool_sizes = roster.groupBy(POOL_KEY).agg(count("*").alias("seats"))
    return (
        busy.groupBy(_POOL_DAY_KEY)
        .agg(
            *(F.sum(name).alias(name) for name in _MOVE_COUNT_COLUMNS),
            count("*").alias("busy"),
        )
        .filter(col("moves") > 0)
        .join(pool_sizes, POOL_KEY)
        .withColumn("idle", col("seats") - col("busy"))
    )


def _rota_window_size() -> Column:
    """Return the number of rota positions over which the penalty rises before reaching its cap."""
    return col("moves") * _ROTA_STEPS_PER_VISIT


def _rota_start() -> Column:
    """Return the rota's starting position, hashed from the pool and day so that it varies daily."""
    return pmod(xxhash64(*_POOL_DAY_KEY), "seats")


def _rota_offset() -> Column:
    return pmod(col("seat") - 1 - _rota_start(), "seats")


def _join_conflict_days(busy: DataFrame, days: DataFrame) -> DataFrame:
    busy = busy.drop(*_MOVE_COUNT_COLUMNS)
    row_id = ["seat", "scheduled_date_id"]
    return look_up(
        busy, days, _POOL_DAY_KEY, row_id, how="inner", table_rows=days.count()
    )


def _with_search_depth(demand: DataFrame, busy: DataFrame) -> DataFrame:
    """Add ``depth``, a rank cutoff covering one idle engineer per move, capped at the pool size.

    If the top ranks contain enough idle engineers, only the busy engineers in those ranks extend
    the cutoff.
    """
    top_ranked_busy = _join_conflict_days(busy, demand).filter(
        col("rank") <= _rota_window_size()
    )
    skipped_counts = top_ranked_busy.groupBy(_POOL_DAY_KEY).agg(
        count("*").alias("skipped")
    )
    shallow_depth = col("moves") + coalesce("skipped", lit(0))
    depth = when(shallow_depth <= _rota_window_size(), shallow_depth).otherwise(
        col("moves") + col("busy")
    )
    return demand.join(skipped_counts, _POOL_DAY_KEY, "left").select(
        *_POOL_DAY_KEY,
        *_MOVE_COUNT_COLUMNS,
        "seats",
        "idle",
        least(depth, "seats").alias("depth"),
    )


def _explode_range(
    pool_days: DataFrame, output_column: str, first: int, last: Column
) -> DataFrame:
    """Explode ``first`` to ``last`` inclusive, in chunks to spread large ranges across tasks."""
    chunk_start = col("stretch")
    chunk_starts = sequence(lit(first), last, lit(_RANGE_CHUNK_SIZE))
    chunk_values = sequence(
        chunk_start, least(chunk_start + _RANGE_CHUNK_SIZE - 1, last)
    )
    return (
        pool_days.withColumn("stretch", explode(chunk_starts))
        .repartition(get_shuffle_partitions(pool_days), *_POOL_DAY_KEY, "stretch")
        .withColumn(output_column, explode(chunk_values))
    )


def _find_candidates(
    pool_days: DataFrame, roster: DataFrame, busy: DataFrame
) -> DataFrame:
    """Return the candidate engineers for each pool and day, with their cost and ``free`` slot.

    Candidates are in the rota window or ranked within ``depth``. Anyone else is outranked by enough
    idle engineers to cover every move. If too few are idle, ``depth`` covers the whole pool.
    """
    # Every seat and rank has a match. Left joins prevent Spark from broadcasting the exploded
    # side, whose row count it cannot estimate.
    costs = _hint_join_by_row_count(roster.select(*POOL_KEY, "seat", "rank", "cost"))
    rota_candidates = (
        _explode_range(pool_days, "step", 0, least(_rota_window_size(), "seats") - 1)
        .withColumn("seat", pmod(_rota_start() + col("step"), "seats") + 1)
        .drop("step")
        .join(costs, [*POOL_KEY, "seat"], "left")
    )
    low_cost_candidates = (
        _explode_range(
            pool_days.filter(_rota_window_size() < col("seats")),
            "rank",
            1,
            col("depth"),
        )
        .join(costs, [*POOL_KEY, "rank"], "left")
        .filter(~is_true(_rota_offset() < _rota_window_size()))
    )
    rota_penalty = ROTA_WEIGHT * least(_rota_offset() / _rota_window_size(), lit(1.0))
    booked_candidates = (
        _join_conflict_days(busy, pool_days)
        .filter((_rota_offset() < _rota_window_size()) | (col("rank") <= col("depth")))
        .select(*_POOL_DAY_KEY, "seat", "free", lit(True).alias("booked"))
    )
    free_slot = when(isnull("booked"), "All Day").otherwise(col("free"))
    return (
        rota_candidates.unionByName(low_cost_candidates)
        .select(
            *_POOL_DAY_KEY, "seat", "moves", (col("cost") + rota_penalty).alias("cost")
        )
        .join(booked_candidates.hint("shuffle_hash"), [*_POOL_DAY_KEY, "seat"], "left")
        .select(*_POOL_DAY_KEY, "seat", "moves", "cost", free_slot.alias("free"))
        .dropna(subset="free")
    )


def _rank_candidates(candidates: DataFrame, roster: DataFrame) -> DataFrame:
    """Rank candidates by cost per pool, day and ``free`` slot, keeping at most one per move."""
    candidates_by_cost = OrderedGroups.of(
        candidates, [*_POOL_DAY_KEY, "free"], ["cost", "seat"]
    )
    return (
        candidates_by_cost.with_count("offer_no")
        .rows.filter(col("offer_no") <= col("moves"))
        .join(_hint_join_by_row_count(roster), [*POOL_KEY, "seat"], "left")
        .select(
            *_POOL_DAY_KEY,
            "free",
            "offer_no",
            col("engineer_id").alias("proposed_engineer_id"),
            "expected_travel_minutes",
        )
    )


def _with_offer_key(requests: DataFrame) -> DataFrame:
    """Derive the join key (``free``, ``offer_no``) from a visit's rank within its slot (``turn``).

    Idle engineers are assigned to All Day visits first, then AM visits, then PM visits. Once idle
    engineers run out, PM visits wrap around to those just assigned an AM visit. Remaining visits
    go to engineers who have only the matching half-day free.
    """
    slot = col("appointment_slot")
    visit_rank = col("turn")
    all_day_moves = col("all_day_moves")
    remaining_idle = when(slot == "All Day", 0).otherwise(
        greatest(col("idle") - all_day_moves, lit(0))
    )
    uses_remaining_idle = visit_rank <= remaining_idle
    offset = when(slot == "PM", least("am_moves", remaining_idle)).otherwise(0)
    idle_rank = all_day_moves + try_mod(offset + visit_rank - 1, remaining_idle) + 1
    return requests.withColumns(
        {
            "free": when(uses_remaining_idle, "All Day").otherwise(slot),
            "offer_no": when(uses_remaining_idle, idle_rank).otherwise(
                visit_rank - remaining_idle
            ),
        }
    )
