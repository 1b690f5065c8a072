"""Test tables with data quality issues and key skew (one key holds a third of the rows).

All names, postcodes and corrupted payloads are synthetic.
"""

import json
import random
from collections.abc import Sequence
from datetime import date, datetime, timedelta

from fieldops import domain
from tests.support import DAYS, key_of_day

CUSTOMERS, ENGINEERS, EXCHANGES = 90, 24, 10
ORDERS = 400
TICKETS = 400
VISITS = 700
MESSAGES = 400
# IDs cross one million, where lexicographic and numeric sort orders diverge.
FIRST_ID_NUMBER = 999_800
FIRST_FEED_TICKET_NUMBER = 9_999_800
# The feeds span several days, including the start of UK daylight saving time.
FEED_START = datetime(2026, 3, 26)

_BAD_DATE_KEYS = (0, 19000101, 99991231, 20240230, 20241301, 20231231, 20260101)
_NAMES = (
    "Ann Lee",
    "ann  lee",
    "Anne Lee",
    "Annee Lee",
    "Ann Lea",
    "Zoë Ng",
    "ZOË NG",
    "Zoe Ng",
)
_EDGE_CASE_NAMES = (
    "",
    " ",
    "A",
    "B",
    "茶店",
    "茶😀店",
    'O"Hara,\nJo',
    "x" * 300,
    "x" * 150 + "y" + "x" * 150,
)
_MALFORMED_PAYLOADS = (None, "", "PING", "[]", "null", '{"visit_id":"VIS0', "{} {}")


class _MessyDataGenerator(random.Random):
    def maybe(self, value, *alternatives):
        """Return ``value`` 88% of the time, otherwise None or one of ``alternatives``."""
        return value if self.random() < 0.88 else self.choice((None, *alternatives))

    def category(self, values: Sequence[str]):
        value = values[0] if self.random() < 0.4 else self.choice(values)
        return self.maybe(value, value.lower(), f" {value} ", f"{value} ", "", "Other")

    def reference(self, id_format: str, count: int, start: int = 1):
        offset = 0 if self.random() < 1 / 3 else self.randrange(count)
        return self.maybe(id_format % (start + offset), id_format % 90_000_001)

    def parties(self) -> tuple:
        """Return customer, exchange and engineer foreign keys, never using the last ID of each."""
        return (
            self.reference("CUST%05d", CUSTOMERS - 1),
            self.reference("EXC%03d", EXCHANGES - 1),
            self.reference("ENG%04d", ENGINEERS - 1),
        )

    def day(self) -> date:
        return self.choice(self.choice((DAYS, DAYS[55:63], DAYS[-40:], DAYS[:30])))

    def date_key(self, day: date):
        return self.maybe(key_of_day(day), *_BAD_DATE_KEYS)

    def hours(self):
        return self.maybe(
            self.randrange(10, 720) / 10, 0.0, -0.0, -0.5, 24.0, 9999.9, -30.0
        )

    def moment(self) -> datetime:
        half_hours = self.randrange(400)
        seconds = self.choice((0, 0, 1))
        return FEED_START + timedelta(minutes=30 * half_hours, seconds=seconds)

    def arrival(self, event_time: datetime) -> datetime:
        return event_time + timedelta(hours=self.choice((0, 1, 72, 500)))

    def delivered(self, rows: list) -> list:
        """Duplicate a tenth of the rows, add many copies of one row, and randomize the order."""
        rows = rows + self.sample(rows, len(rows) // 10) + [rows[7]] * (len(rows) // 2)
        return self.sample(rows, len(rows))


def _make_customer(dirt: _MessyDataGenerator, number: int) -> tuple:
    return (
        f"CUST{number:05d}",
        dirt.maybe(dirt.choice(_NAMES + _EDGE_CASE_NAMES)),
        dirt.category(domain.REGIONS),
        dirt.maybe(dirt.choice(("QA1 1AA", "qa11aa", "QB2 2BB")), "XX0 0XX", " "),
        dirt.category(domain.CUSTOMER_TYPES),
    )


def _make_engineer(dirt: _MessyDataGenerator, number: int) -> tuple:
    return (
        f"ENG{number:04d}",
        dirt.maybe(dirt.choice(_NAMES[:3])),
        "London" if number == 1 else dirt.category(domain.REGIONS[:2]),
        "Repair" if number == 1 else dirt.category(domain.TEAMS[1:]),
        dirt.maybe(dirt.randint(1, 20), -3, 400),
    )


def _make_exchange(dirt: _MessyDataGenerator, number: int) -> tuple:
    town = dirt.maybe(f"Town {number}", "")
    return f"EXC{number:03d}", town, dirt.category(domain.REGIONS), town


def _order(dirt: _MessyDataGenerator, number: int) -> tuple:
    return (
        f"ORD{number:06d}",
        *dirt.parties(),
        dirt.date_key(dirt.day()),
        dirt.category(domain.ORDER_TYPES),
        dirt.category(domain.ORDER_STATUSES),
        dirt.maybe(dirt.randint(1, 7), 0, -1, 2**40),
        dirt.maybe(dirt.randint(0, 9), -2, 3650, 3651, 2**40),
        dirt.maybe(dirt.random() < 0.3),
    )


def _make_ticket(dirt: _MessyDataGenerator, number: int) -> tuple:
    day = dirt.day()
    return (
        f"TCK{number:06d}",
        *dirt.parties(),
        dirt.date_key(day),
        dirt.date_key(day + timedelta(days=dirt.randint(-1, 3))),
        dirt.category(domain.FAULT_TYPES),
        dirt.hours(),
        dirt.maybe(dirt.random() < 0.3),
    )


def _make_visit(
    dirt: _MessyDataGenerator, number: int, first_ticket: int = FIRST_ID_NUMBER
) -> dict:
    for_order = dirt.random() < 0.5
    for_both = dirt.random() < 0.05
    order_id = dirt.reference("ORD%06d", ORDERS, FIRST_ID_NUMBER)
    ticket_id = dirt.reference("TCK%06d", TICKETS, first_ticket)
    return {
        "visit_id": f"VIS{number:06d}",
        "order_id": order_id if for_order or for_both else None,
        "ticket_id": ticket_id if not for_order or for_both else None,
        "engineer_id": dirt.parties()[2],
        "scheduled_date_id": dirt.date_key(dirt.day()),
        "visit_status": dirt.category(domain.VISIT_STATUSES),
        "appointment_slot": dirt.category(domain.APPOINTMENT_SLOTS),
        "travel_time_minutes": dirt.maybe(dirt.randint(5, 90), -1, 0, 999, 2**50),
        "visit_outcome": dirt.category(domain.VISIT_OUTCOMES),
    }


def _make_order_message(dirt: _MessyDataGenerator, number: int) -> tuple:
    changed_at = dirt.moment()
    order_number = FIRST_ID_NUMBER + dirt.choice(
        (0, dirt.randrange(40), 30_000_000 + dirt.randrange(60))
    )
    return (
        number,
        f"ORD{order_number:06d}",
        changed_at,
        dirt.arrival(changed_at),
        *dirt.parties(),
        dirt.maybe(
            changed_at.date() - timedelta(days=dirt.randrange(4)), date(1970, 1, 1)
        ),
        dirt.category(domain.ORDER_TYPES),
        dirt.category(("Pending", "Completed", "Cancelled")),
        dirt.maybe(dirt.randint(1, 7), 0, -1, 2**40),
        dirt.maybe(dirt.randint(0, 9), -2),
    )


def _make_ticket_message(dirt: _MessyDataGenerator, number: int) -> tuple:
    reported_at = dirt.moment()
    parents = (
        None,
        FIRST_FEED_TICKET_NUMBER,
        FIRST_FEED_TICKET_NUMBER,
        number - 1,
        number - 1,
        number + 1,
    )
    return (
        number,
        dirt.maybe(reported_at, datetime(1969, 12, 31, 23, 59)),
        dirt.arrival(reported_at),
        *dirt.parties(),
        dirt.category(domain.FAULT_TYPES),
        dirt.hours(),
        dirt.maybe(dirt.random() < 0.5),
        dirt.maybe(dirt.choice(parents), number, 5),
    )


def _make_visit_message(dirt: _MessyDataGenerator, number: int) -> tuple:
    report = _make_visit(
        dirt, dirt.choice((1, dirt.randrange(300), number)), FIRST_FEED_TICKET_NUMBER
    )
    report["visit_id"] = dirt.maybe(report["visit_id"], 17)
    report["scheduled_date"] = dirt.maybe(
        "2026-03-27", "2026-02-30", "27/03/2026", "2026-3-7"
    )
    report["travel_time_minutes"] = dirt.maybe(
        report["travel_time_minutes"], "25", 12.5, 2**63
    )
    payload = json.dumps(
        report, indent=dirt.choice((None, 1)), ensure_ascii=dirt.random() < 0.5
    )
    return number, dirt.moment(), dirt.maybe(payload, *_MALFORMED_PAYLOADS)


def generate_messy_tables(seed: int = 7) -> dict[str, list]:
    dirt = _MessyDataGenerator(seed)

    def generate_rows(make_row, count: int, start: int = 1) -> list:
        return [make_row(dirt, number) for number in range(start, start + count)]

    return {
        "dim_customers": generate_rows(_make_customer, CUSTOMERS),
        "dim_engineers": generate_rows(_make_engineer, ENGINEERS),
        "dim_exchanges": generate_rows(_make_exchange, EXCHANGES),
        "fact_orders": dirt.delivered(generate_rows(_order, ORDERS, FIRST_ID_NUMBER)),
        "fact_fault_tickets": dirt.delivered(
            generate_rows(_make_ticket, TICKETS, FIRST_ID_NUMBER)
        ),
        "fact_engineer_visits": dirt.delivered(
            generate_rows(_make_visit, VISITS, FIRST_ID_NUMBER)
        ),
        "order_feed": dirt.delivered(generate_rows(_make_order_message, MESSAGES)),
        "ticket_feed": dirt.delivered(
            generate_rows(_make_ticket_message, TICKETS, FIRST_FEED_TICKET_NUMBER)
        ),
        "visit_feed": dirt.delivered(generate_rows(_make_visit_message, MESSAGES)),
    }
