"""Schemas of the dimension, fact and feed tables. Each table's first column is its primary key."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

_TEXT = StringType()
_WHOLE = LongType()
_REAL = DoubleType()
_FLAG = BooleanType()
_DAY = DateType()
_TIME = TimestampNTZType()


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


DIMENSIONS = {
    "dim_date": _build_schema(
        date_id=_WHOLE,
        full_date=_DAY,
        day=_WHOLE,
        month=_WHOLE,
        month_name=_TEXT,
        quarter=_WHOLE,
        year=_WHOLE,
        day_of_week=_TEXT,
        is_weekend=_FLAG,
    ),
    "dim_customers": _build_schema(
        customer_id=_TEXT,
        customer_name=_TEXT,
        region=_TEXT,
        postcode=_TEXT,
        customer_type=_TEXT,
    ),
    "dim_engineers": _build_schema(
        engineer_id=_TEXT,
        engineer_name=_TEXT,
        region=_TEXT,
        team=_TEXT,
        experience_years=_WHOLE,
    ),
    "dim_exchanges": _build_schema(
        exchange_id=_TEXT, exchange_name=_TEXT, region=_TEXT, city=_TEXT
    ),
}

FACTS = {
    "fact_orders": _build_schema(
        order_id=_TEXT,
        customer_id=_TEXT,
        exchange_id=_TEXT,
        engineer_id=_TEXT,
        order_date_id=_WHOLE,
        order_type=_TEXT,
        status=_TEXT,
        sla_target_days=_WHOLE,
        actual_completion_days=_WHOLE,
        sla_breached=_FLAG,
    ),
    "fact_fault_tickets": _build_schema(
        ticket_id=_TEXT,
        customer_id=_TEXT,
        exchange_id=_TEXT,
        engineer_id=_TEXT,
        reported_date_id=_WHOLE,
        resolved_date_id=_WHOLE,
        fault_type=_TEXT,
        resolution_time_hours=_REAL,
        repeat_fault=_FLAG,
    ),
    "fact_engineer_visits": _build_schema(
        visit_id=_TEXT,
        order_id=_TEXT,
        ticket_id=_TEXT,
        engineer_id=_TEXT,
        scheduled_date_id=_WHOLE,
        visit_status=_TEXT,
        appointment_slot=_TEXT,
        travel_time_minutes=_WHOLE,
        visit_outcome=_TEXT,
    ),
}

FEEDS = {
    "order_feed": _build_schema(
        message_id=_WHOLE,
        order_id=_TEXT,
        changed_at=_TIME,
        received_at=_TIME,
        customer_id=_TEXT,
        exchange_id=_TEXT,
        engineer_id=_TEXT,
        order_date=_DAY,
        order_type=_TEXT,
        status=_TEXT,
        sla_target_days=_WHOLE,
        elapsed_days=_WHOLE,
    ),
    "ticket_feed": _build_schema(
        ticket_no=_WHOLE,
        reported_at=_TIME,
        received_at=_TIME,
        customer_id=_TEXT,
        exchange_id=_TEXT,
        engineer_id=_TEXT,
        fault_type=_TEXT,
        resolution_time_hours=_REAL,
        seen_before=_FLAG,
        parent_ticket_no=_WHOLE,
    ),
    "visit_feed": _build_schema(message_id=_WHOLE, received_at=_TIME, payload=_TEXT),
}

# In load order: facts reference dimensions, and visits reference the other two fact tables.
STAR = DIMENSIONS | FACTS
SCHEMAS = STAR | FEEDS


def get_primary_key(table: str) -> str:
    """Return the name of the table's primary key column."""
    return SCHEMAS[table].names[0]
