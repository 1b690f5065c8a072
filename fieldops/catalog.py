"""SQL definitions of the tables and the five views, which stay up to date in every session.

A view created from a DataFrame is pinned to its file listing at creation time. These definitions
resolve a table's latest commit at query time, so they reflect loads from any writer. They return
the same rows as their counterparts in ``operators.semantic``. A dimension may grow large after
the views are published, so facts are always pre-aggregated by join key.
"""

import io
from collections.abc import Sequence

import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fieldops.sources import files
from fieldops.sources.commits import ROWS, StoredTable
from fieldops.sources.tables import Tables

_ACTIVE_ROWS_SQL = """
    WITH newest AS (
        SELECT max_by(commit.slots.rows, commit.number) AS slots
        FROM (SELECT from_json(value, 'number bigint, slots struct<rows: map<string, int>>') commit
              FROM text.`{commits}` WHERE _metadata.file_name LIKE '%.json')
    )
    SELECT {columns} FROM parquet.`{rows}` WHERE {is_live}
"""
_IS_ACTIVE = "try_element_at((SELECT slots FROM newest), string(block)) = slot"
# Delivered files are active until the first commit. Slot and block are then only in the file paths.
# Spark evaluates the path predicate for every row, so paths are compared as strings, not parsed.
_IS_ACTIVE_OR_DELIVERED = """
    coalesce(
        array_contains(
            (SELECT transform(map_entries(slots), e -> concat('slot=', e.value, '/block=', e.key))
             FROM newest),
            substring_index(substring_index(_metadata.file_path, '/', -3), '/', 2)),
        NOT contains(_metadata.file_path, '.table/rows/slot='))
"""


def _percentage_sql(numerator: str, denominator: str) -> str:
    return f"round(try_divide(sum({numerator}), sum({denominator})) * 100, 2)"


def _mean_from_tenths_sql(tenths: str, count: str) -> str:
    """Round the mean half away from zero in integer arithmetic, like ``mean_from_scaled_sum``."""
    tenths = f"CAST({tenths} AS decimal(36, 0))"
    count = f"nullif(sum({count}), 0)"
    doubled = f"({tenths} * 2 + if({tenths} < 0, -{count}, {count}))"
    return f"double(({doubled} - {doubled} % ({count} * 2)) / ({count} * 2)) / 10"


_TICKET_MEASURES = """
    count(ticket_id) AS tickets, count_if(repeat_fault) AS repeats,
    count(resolution_time_hours) AS resolved,
    sum(bigint(rint(resolution_time_hours * 10))) AS tenths,
    min(resolution_time_hours) AS least_hours, max(resolution_time_hours) AS most_hours
"""

SLA_COMPLIANCE = f"""
    SELECT region, order_type, sum(orders) AS total_orders, sum(completed) AS completed_orders,
           sum(breaches) AS sla_breached_count,
           {_percentage_sql("breaches", "completed")} AS sla_breach_pct,
           {_percentage_sql("compliant", "completed")} AS sla_compliance_pct
    FROM (SELECT customer_id, order_type, count(order_id) AS orders,
                 count_if(status = 'Completed') AS completed, count_if(sla_breached) AS breaches,
                 count_if(status = 'Completed' AND NOT sla_breached) AS compliant
          FROM facts GROUP BY customer_id, order_type)
    LEFT JOIN dimension USING (customer_id)
    GROUP BY region, order_type
"""

ENGINEER_FAULT_PERFORMANCE = f"""
    SELECT engineer_name, region, team, sum(tickets) AS total_tickets,
           {_mean_from_tenths_sql("sum(tenths)", "resolved")} AS avg_resolution_hours,
           round(min(least_hours), 1) AS min_resolution_hours,
           round(max(most_hours), 1) AS max_resolution_hours,
           sum(repeats) AS repeat_faults_handled
    FROM (SELECT engineer_id, {_TICKET_MEASURES} FROM facts GROUP BY engineer_id)
    LEFT JOIN dimension USING (engineer_id)
    GROUP BY engineer_name, region, team
"""

MONTHLY_ORDER_TREND = """
    SELECT year, month, month_name, order_type, sum(orders) AS monthly_orders,
           sum(sum(orders)) OVER (PARTITION BY order_type ORDER BY year, month) AS running_total
    FROM (SELECT order_date_id AS date_id, order_type, count(order_id) AS orders
          FROM facts GROUP BY order_date_id, order_type)
    LEFT JOIN dimension USING (date_id)
    GROUP BY year, month, month_name, order_type
"""

ENGINEER_VISIT_PERFORMANCE = f"""
    SELECT engineer_name, region, team, sum(visits) AS total_visits,
           sum(completed) AS completed_visits, sum(missed) AS missed_visits,
           sum(rescheduled) AS rescheduled_visits,
           {_percentage_sql("completed", "visits")} AS completion_rate_pct,
           {_mean_from_tenths_sql("sum(minutes) * 10", "timed")} AS avg_travel_minutes
    FROM (SELECT engineer_id, count(visit_id) AS visits,
                 count_if(visit_status = 'Completed') AS completed,
                 count_if(visit_status = 'Missed') AS missed,
                 count_if(visit_status = 'Rescheduled') AS rescheduled,
                 count(travel_time_minutes) AS timed,
                 sum(CAST(travel_time_minutes AS decimal(19, 0))) AS minutes
          FROM facts GROUP BY engineer_id)
    LEFT JOIN dimension USING (engineer_id)
    GROUP BY engineer_name, region, team
"""

REPEAT_FAULT_RATE = f"""
    SELECT region, customer_type, sum(tickets) AS total_faults, sum(repeats) AS repeat_faults,
           {_percentage_sql("repeats", "tickets")} AS repeat_fault_rate_pct,
           {_mean_from_tenths_sql("sum(tenths)", "resolved")} AS avg_resolution_hours
    FROM (SELECT customer_id, {_TICKET_MEASURES} FROM facts GROUP BY customer_id)
    LEFT JOIN dimension USING (customer_id)
    GROUP BY region, customer_type
"""


def write_schema_file(table: StoredTable, schema: StructType) -> None:
    """Write a stable file for schema inference, since a load may be replacing the data files."""
    path = f"{table.path}/{ROWS}/_common_metadata"
    if not files.exists(table.spark, path):
        footer = io.BytesIO()
        pq.write_metadata(to_arrow_schema(schema), footer)
        files.write_bytes(table.spark, path, footer.getvalue())


def build_table_sql(tables: Tables, name: str) -> str:
    """Build a query that selects the table's active rows at query time."""
    root = f"{tables.qualified_location}/{name}".replace("`", "``")
    columns = ", ".join(map(_quote_identifier, tables.read(name).columns))
    if tables.stored(name).exists:
        commits = f"{root}.table/commits"
        rows = f"{root}.table/rows"
        is_active = _IS_ACTIVE
    else:
        commits, rows = (
            f"{root}.{{parquet,table/{part}}}" for part in ("commits", "rows/*/*")
        )
        is_active = _IS_ACTIVE_OR_DELIVERED
    return _ACTIVE_ROWS_SQL.format(
        commits=commits, rows=rows, columns=columns, is_live=is_active
    )


def build_view_sql(tables: Tables, statement: str, sources: Sequence[str]) -> str:
    """Prefix one of the view statements above with CTEs for its fact and dimension tables."""
    facts_sql, dimension_sql = (build_table_sql(tables, name) for name in sources)
    return f"WITH facts AS ({facts_sql}), dimension AS ({dimension_sql}) {statement}"


def create_view(
    tables: Tables, name: str, query: str, database: str | None = None
) -> None:
    """Create or replace a view in ``database``, or a temporary view if no database is given."""
    spark = tables.spark
    if database is None:
        spark.sql(
            f"CREATE OR REPLACE TEMPORARY VIEW {_quote_identifier(name)} AS {query}"
        )
        return
    if not spark.catalog.databaseExists(database):
        database_path = f"{tables.qualified_location}/catalog".replace("'", r"\'")
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{database_path}'"
        )
    spark.sql(f"CREATE OR REPLACE VIEW {database}.{_quote_identifier(name)} AS {query}")


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"
