from datetime import datetime

from fieldops.operators.device_reports import parse_reports
from fieldops.plans.fact_builds import build_fact_engineer_visits
from fieldops.sources.literals import literal_frame
from fieldops.sources.schemas import FEEDS
from fieldops.sources.tables import Tables
from tests.brute_force import parse_report, classify_report
from tests.support import assert_same_rows, write_tables

NOON = datetime(2026, 1, 5, 12)


def report(overrides: str = "") -> str:
    """Build a valid JSON payload, then append ``overrides`` so its fields take precedence."""
    return f'{{"visit_id":"V1","order_id":"O1","scheduled_date":"2026-01-05"{overrides and ","}{overrides}}}'


# All payloads, including the corrupted ones, are synthetic.
PAYLOADS_BY_OUTCOME = {
    "accepted": [
        report(),
        f"\n {report()}\t\r\n",
        report('"travel_time_minutes":null'),
        report('"travel_time_minutes":-9223372036854775808'),
        report('"travel_time_minutes":"soon","travel_time_minutes":5'),
        report('"order_id":null,"ticket_id":7'),
        report('"visit_id":""'),
        report('"scheduled_date":"2024-02-29"'),
        report('"seal":"x","Visit_ID":1,"device":{"a":1,"a":[{}]}'),
        report(f'"notes":"{"long " * 20_000}"'),
    ],
    "malformed": [
        None,
        "",
        "null",
        "7",
        '"text"',
        f"[{report()}]",
        report()[:-1],
        report() + " x",
        report() + report(),
        report() + "," + report(),
        report() + "]",
        report() + ',{"seal":"1"}]',
        report()[:-1] + ",}",
        report().replace('"', "'"),
        report('"notes":NaN'),
        report('"notes":01'),
        report('"notes":"raw\ttab"'),
        report('"notes":"\\q"'),
    ],
    "no_visit_id": [
        "{}",
        *(report(f'"visit_id":{value}') for value in ("null", "5", '["V"]')),
    ],
    "bad_parent": [
        report(field)
        for field in ('"order_id":null', '"ticket_id":""', '"ticket_id":0')
    ],
    "bad_date": [
        report(f'"scheduled_date":{day}')
        for day in (
            "null",
            "20260105",
            '"2026-1-5"',
            '"2026-02-29"',
            '"2026-01-05\\n"',
            '" 2026-01-05"',
            '"2026-01-05T10:00"',
            '"0000-01-01"',
        )
    ],
    "bad_travel": [
        report(f'"travel_time_minutes":{minutes}')
        for minutes in (
            '"5"',
            '""',
            "5.0",
            "1e2",
            "true",
            "[5]",
            '{"a":1,"a":2}',
            str(2**63),
        )
    ],
}


def parse_payloads(spark, payloads: list) -> list:
    messages = [(number, NOON, payload) for number, payload in enumerate(payloads)]
    return parse_reports(literal_frame(spark, messages, FEEDS["visit_feed"])).collect()


def test_payloads_are_classified_by_first_matching_rule(spark):
    expected = {
        payload: outcome
        for outcome, payloads in PAYLOADS_BY_OUTCOME.items()
        for payload in payloads
    }
    assert {
        payload: classify_report(parse_report(payload)) for payload in expected
    } == expected
    assert {
        row.payload: row.verdict for row in parse_payloads(spark, list(expected))
    } == expected


def test_preserves_strings_and_serializes_other_values_as_json(spark):
    fields = '"visit_id":" v\\u00e9😀","engineer_id":17,"visit_status":true,"visit_outcome":[1,"a"]'
    (row,) = parse_payloads(spark, [report(fields)])
    actual = (row.visit_id, row.engineer_id, row.visit_status, row.visit_outcome)
    assert actual == (" vé😀", "17", "true", '[1,"a"]')


def test_invalid_update_is_quarantined_and_last_valid_report_is_kept(spark, tmp_path):
    invalid = report('"travel_time_minutes":"n/a"')
    corrected = report('"travel_time_minutes":9')
    feed = [
        (1, NOON, report()),
        (2, NOON, corrected),
        (3, NOON, invalid),
        (3, NOON, invalid),
    ]
    source = write_tables(tmp_path / "source", visit_feed=feed)
    output = str(tmp_path / "built")

    visits = build_fact_engineer_visits(spark, source, output)

    assert_same_rows(visits, [("V1", "O1", None, None, 20260105, None, None, 9, None)])
    quarantine = Tables(spark, output).read("visit_quarantine")
    assert_same_rows(quarantine, [(3, NOON, "bad_travel", "V1", invalid)])
