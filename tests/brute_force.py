"""Brute-force reference implementations, in plain Python, for jobs with no reference SQL."""

import json
import re
from collections import Counter, defaultdict
from collections.abc import Iterable
from datetime import date, timedelta
from itertools import combinations, pairwise

from pyspark.sql import DataFrame

from fieldops.jobs import Job, get_reference_sql
from fieldops.plans import fact_builds
from fieldops.sources.schemas import FACTS, get_primary_key
from tests.support import (
    FIRST_DAY,
    query_duckdb,
    assert_matches_reference_sql,
    assert_same_rows,
    key_of_day,
    read_records,
)

_COPIED_FIELDS = ("order_id", "ticket_id", "engineer_id")


def read_deduplicated(location: str, table: str) -> list[dict]:
    return list(
        {
            next(iter(row.values())): row for row in read_records(location, table)
        }.values()
    )


def find_components(nodes: Iterable, edges: Iterable[tuple]) -> dict:
    """Map each node to the set of nodes in its connected component."""
    components = {node: {node} for node in nodes}
    for source, target in edges:
        if components[source] is not components[target]:
            merged = components[source] | components[target]
            components.update(dict.fromkeys(merged, merged))
    return components


def within_one_edit(left: str, right: str) -> bool:
    shorter, longer = sorted((left, right), key=len)
    if len(shorter) == len(longer):
        return sum(a != b for a, b in zip(shorter, longer, strict=True)) <= 1
    return any(longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer)))


def duplicate_customer_groups(location: str) -> list[tuple]:
    customers = read_records(location, "dim_customers")
    by_postcode = defaultdict(list)
    for row in customers:
        raw_values = (row["customer_name"], row["postcode"])
        name, postcode = ((text or "").lower().replace(" ", "") for text in raw_values)
        if name and postcode not in ("", "xx00xx"):
            by_postcode[postcode].append((row["customer_id"], name))
    edges = [
        (left_id, right_id)
        for accounts in by_postcode.values()
        for (left_id, left_name), (right_id, right_name) in combinations(accounts, 2)
        if within_one_edit(left_name, right_name)
    ]
    components = find_components((row["customer_id"] for row in customers), edges)
    return [
        (customer, min(members), len(members))
        for customer, members in components.items()
    ]


def engineer_territories(location: str) -> list[tuple]:
    tickets = read_deduplicated(location, "fact_fault_tickets")
    pairs = [(ticket["engineer_id"], ticket["exchange_id"]) for ticket in tickets]
    pairs = [pair for pair in pairs if None not in pair]
    workload = Counter(engineer for engineer, _ in pairs)
    exchanges = {exchange for _, exchange in pairs}
    edges = [
        pair
        for pair, n in Counter(pairs).items()
        if n >= 2 and n * 10 >= workload[pair[0]]
    ]
    components = find_components([*workload, *exchanges], edges)
    return [
        (
            node,
            min(members & exchanges),
            len(members & exchanges),
            len(members - exchanges),
        )
        for node, members in components.items()
        if node in exchanges
    ]


def page_rank(weights: dict[tuple, int], iterations: int) -> list[tuple]:
    out_weights, in_weights = Counter(), Counter()
    for (source, target), weight in weights.items():
        out_weights[source] += weight
        in_weights[target] += weight
    nodes = set(out_weights) | set(in_weights)
    scores = {node: 1 / len(nodes) for node in nodes}
    for _ in range(iterations):
        dangling_mass = sum(scores[node] for node in nodes if not out_weights[node])
        contributions = {node: dangling_mass / len(nodes) for node in nodes}
        for (source, target), weight in weights.items():
            contributions[target] += scores[source] * weight / out_weights[source]
        scores = {
            node: 0.15 / len(nodes) + 0.85 * contributions[node] for node in nodes
        }
    return [(node, in_weights[node], out_weights[node], scores[node]) for node in nodes]


def engineer_handover_rank(location: str) -> list[tuple]:
    date_keys = {row["date_id"] for row in read_records(location, "dim_date")}
    visits_by_job = defaultdict(list)
    for visit in read_deduplicated(location, "fact_engineer_visits"):
        job = (visit["order_id"], visit["ticket_id"])
        date_key = visit["scheduled_date_id"]
        if (
            job.count(None) == 1
            and date_key in date_keys
            and visit["engineer_id"] is not None
        ):
            visits_by_job[job].append(
                (date_key, int(visit["visit_id"][3:]), visit["engineer_id"])
            )
    visit_pairs = (
        pair for visits in visits_by_job.values() for pair in pairwise(sorted(visits))
    )
    return page_rank(
        Counter((a[2], b[2]) for a, b in visit_pairs if a[2] != b[2]), iterations=20
    )


def parse_report(payload: str | None) -> dict | None:
    def reject_constant(constant: str):
        raise ValueError(constant)

    try:
        report = json.loads(payload or "", parse_constant=reject_constant)
    except ValueError:
        return None
    return report if isinstance(report, dict) else None


def _is_date(text: object) -> bool:
    try:
        return bool(
            re.fullmatch(r"\d{4}-\d\d-\d\d", text, re.ASCII)
            and date.fromisoformat(text)
        )
    except (TypeError, ValueError):
        return False


def classify_report(report: dict | None) -> str:
    if report is None:
        return "malformed"
    if not isinstance(report.get("visit_id"), str):
        return "no_visit_id"
    if (report.get("order_id") is None) == (report.get("ticket_id") is None):
        return "bad_parent"
    if not _is_date(report.get("scheduled_date")):
        return "bad_date"
    minutes = report.get("travel_time_minutes")
    if minutes is not None and not (
        type(minutes) is int and -(2**63) <= minutes < 2**63
    ):
        return "bad_travel"
    return "accepted"


def stream_land_visits(location: str) -> list[tuple]:
    rows = []
    for message in read_deduplicated(location, "visit_feed"):
        report = parse_report(message["payload"])
        status = classify_report(report)
        visit_id = (
            None if status in ("malformed", "no_visit_id") else report["visit_id"]
        )
        rows.append(
            (message["message_id"], message["received_at"].date(), status, visit_id)
        )
    return rows


def build_fact_engineer_visits(location: str) -> list[tuple]:
    messages = sorted(
        read_deduplicated(location, "visit_feed"),
        key=lambda message: message["message_id"],
    )
    reports = (parse_report(message["payload"]) for message in messages)
    latest = {
        report["visit_id"]: report
        for report in reports
        if classify_report(report) == "accepted"
    }
    return [
        (
            visit_id,
            *map(report.get, _COPIED_FIELDS),
            int(report["scheduled_date"].replace("-", "")),
            *map(
                report.get, ("visit_status", "appointment_slot", "travel_time_minutes")
            ),
            report.get("visit_outcome"),
        )
        for visit_id, report in latest.items()
    ]


def stream_ticket_first_visit(location: str) -> list[tuple]:
    visit_times_by_ticket = defaultdict(list)
    for message in read_deduplicated(location, "visit_feed"):
        report = parse_report(message["payload"]) or {}
        if report.get("visit_status") == "Completed":
            visit_times_by_ticket[report.get("ticket_id")].append(
                message["received_at"]
            )
    rows = []
    for ticket in read_deduplicated(location, "ticket_feed"):
        if (reported_at := ticket["reported_at"]) is not None:
            times = visit_times_by_ticket[f"TCK{ticket['ticket_no']:06d}"]
            in_window = [
                ts
                for ts in times
                if reported_at <= ts <= reported_at + timedelta(hours=72)
            ]
            first_visit_at = min(in_window, default=None)
            delay_seconds = first_visit_at and int(
                (first_visit_at - reported_at).total_seconds()
            )
            rows.append(
                (ticket["ticket_no"], len(in_window), first_visit_at, delay_seconds)
            )
    return rows


def star_after_feeds(location: str) -> dict[str, dict[str, tuple[dict, bool]]]:
    """Return ``(row, from_feed)`` by primary key for each fact table after applying the feeds."""
    orders, tickets = (
        query_duckdb(location, get_reference_sql(job)).to_pylist()
        for job in (fact_builds.build_fact_orders, fact_builds.build_fact_fault_tickets)
    )
    prior_customers = {
        row["customer_id"] for row in read_deduplicated(location, "fact_fault_tickets")
    } - {None}
    reported_repeats = {
        row["ticket_no"]
        for row in read_deduplicated(location, "ticket_feed")
        if row["seen_before"]
    }
    for ticket in tickets:
        if (
            ticket["customer_id"] in prior_customers
            and int(ticket["ticket_id"][3:]) in reported_repeats
        ):
            ticket["repeat_fault"] = True
    columns = FACTS["fact_engineer_visits"].names
    visits = [
        dict(zip(columns, row, strict=True))
        for row in build_fact_engineer_visits(location)
    ]
    return {
        fact: {
            row[get_primary_key(fact)]: (row, False)
            for row in read_deduplicated(location, fact)
        }
        | {row[get_primary_key(fact)]: (row, True) for row in feed_rows}
        for fact, feed_rows in zip(FACTS, (orders, tickets, visits), strict=True)
    }


def apply_feeds_to_warehouse(location: str) -> list[tuple]:
    years = [
        2025,
        *(row["changed_at"].year for row in read_records(location, "order_feed")),
    ]
    day_offsets = range((date(max(years), 12, 31) - FIRST_DAY).days + 1)
    date_keys = {
        key_of_day(FIRST_DAY + timedelta(days=offset)) for offset in day_offsets
    }
    groups = defaultdict(list)
    for fact, rows in star_after_feeds(location).items():
        for row, from_feed in rows.values():
            date_key = next(
                value for name, value in row.items() if name.endswith("_date_id")
            )
            year_month = (
                divmod(date_key // 100, 100) if date_key in date_keys else (None, None)
            )
            flags = row.get("sla_breached"), row.get("repeat_fault")
            groups[fact, *year_month].append(
                (1, from_feed, any(flags) or row.get("visit_status") == "Missed")
            )
    return [
        (*group, *map(sum, zip(*rows, strict=True))) for group, rows in groups.items()
    ]


REFERENCE_IMPLEMENTATIONS = {
    implementation.__name__: implementation
    for implementation in (
        apply_feeds_to_warehouse,
        build_fact_engineer_visits,
        duplicate_customer_groups,
        engineer_handover_rank,
        engineer_territories,
        stream_land_visits,
        stream_ticket_first_visit,
    )
}


def assert_matches_reference(job: Job, actual_df: DataFrame, location: str) -> None:
    """Assert that the result matches the job's reference SQL, or its Python reference if none."""
    if get_reference_sql(job):
        assert_matches_reference_sql(job, actual_df, location)
    else:
        assert_same_rows(actual_df, REFERENCE_IMPLEMENTATIONS[job.__name__](location))
