"""Business rules that derive fact columns from source system data."""

import string
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    create_map,
    date_add,
    floor,
    lit,
    translate,
    trim,
    try_element_at,
    when,
)

from fieldops.functions import ColumnOrName, to_column
from fieldops.functions.dates import date_key

# An order duration of more than ten years indicates a data error.
MAX_ORDER_DAYS = 3650


def completion_days(status: ColumnOrName, days: ColumnOrName) -> Column:
    """Return the duration in days for completed orders, and null otherwise."""
    return when(to_column(status) == "Completed", to_column(days))


def sla_breached(
    status: ColumnOrName, days: ColumnOrName, target: ColumnOrName
) -> Column:
    """Check whether a completed order exceeded its SLA target; meeting it exactly is not a breach.

    Return false for unfinished orders, and null for completed orders with null days or target.
    """
    return when(
        to_column(status) == "Completed", to_column(days) > to_column(target)
    ).otherwise(False)


def is_compliant(status: ColumnOrName, breached: ColumnOrName) -> Column:
    """Check whether an order is completed and known not to have breached its SLA."""
    return (to_column(status) == "Completed") & ~to_column(breached)


def at_least_one_day(days: ColumnOrName) -> Column:
    """Clamp a duration to a minimum of one day, preserving nulls."""
    return when(to_column(days) < 1, 1).otherwise(to_column(days))


def resolved_date_key(reported_date: ColumnOrName, hours: ColumnOrName) -> Column:
    """Return the date key for ``hours`` after the start of ``reported_date``."""
    return date_key(date_add(reported_date, floor(to_column(hours) / 24).cast("int")))


def folded(value: ColumnOrName) -> Column:
    """Normalize a categorical value by trimming spaces and lowercasing ASCII letters."""
    return translate(trim(value), string.ascii_uppercase, string.ascii_lowercase)


def standardize_value(value: ColumnOrName, canonical: Iterable[str]) -> Column:
    """Return the canonical value that matches after normalization, or else the original value."""
    lookup = create_map(
        [lit(text) for label in canonical for text in (label.lower(), label)]
    )
    return coalesce(try_element_at(lookup, folded(value)), to_column(value))


def exchange_label(town: ColumnOrName) -> Column:
    """Build an exchange name from a town name."""
    return concat(town, lit(" Exchange"))


def references_one_job(order_id: ColumnOrName, ticket_id: ColumnOrName) -> Column:
    """Check whether a visit references either an order or a ticket, but not both."""
    return to_column(order_id).isNull() != to_column(ticket_id).isNull()
