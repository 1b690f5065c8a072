"""Data quality checks to run after a load."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    broadcast,
    col,
    count,
    count_if,
    create_map,
    explode,
    isnull,
    lit,
    when,
    xxhash64,
)
from pyspark.sql.types import DoubleType

from fieldops.domain import CATEGORY_COLUMNS
from fieldops.functions import rules
from fieldops.functions.keys import TICKET_KEY
from fieldops.functions.measures import total
from fieldops.operators.calendar import inner_join_calendar
from fieldops.operators.skew import estimate_salt_counts_per_key_set, key_hash
from fieldops.sources.literals import literal_frame
from fieldops.sources.schemas import FACTS, STAR, get_primary_key
from fieldops.sources.tables import ROW_INDEX, Tables

# Aggregations and hash joins need about 100 bytes of task memory per distinct value.
VALUES_PER_TASK = 2_000_000

_COLUMN_KEY = ["table_name", "column_name"]
_COLUMN_VALUE_KEY = ["column_name", "value"]


def _find_violations(
    rows: DataFrame, record_id: Column, **conditions: Column
) -> DataFrame:
    """Return a (rule, record_id) row for each violation condition a record matches."""
    violated_rules = array(
        [when(condition, lit(rule)) for rule, condition in conditions.items()]
    )
    return rows.filter(reduce(Column.__or__, conditions.values())).select(
        explode(array_compact(violated_rules)).alias("rule"),
        record_id.alias("record_id"),
    )


def _find_order_violations(orders: DataFrame) -> DataFrame:
    days = col("actual_completion_days")
    expected = rules.sla_breached("status", days, "sla_target_days")
    return _find_violations(
        orders,
        col("order_id"),
        sla_flag=~expected.eqNullSafe(col("sla_breached")),
        days_unfinished=~days.eqNullSafe(rules.completion_days("status", days)),
    )


def _find_resolved_date_violations(
    tickets: DataFrame, calendar: DataFrame
) -> DataFrame:
    expected = rules.resolved_date_key("full_date", "resolution_time_hours")
    return _find_violations(
        inner_join_calendar(tickets, calendar, "reported_date_id", "full_date"),
        col("ticket_id"),
        resolved_date=expected.isNotNull()
        & ~expected.eqNullSafe(col("resolved_date_id")),
    )


def _find_first_ticket_violations(tickets: DataFrame) -> DataFrame:
    ticket_number = TICKET_KEY.number("ticket_id")
    first_tickets = (
        tickets.filter(col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            F.min(ticket_number).alias("first"),
            F.min(when(col("repeat_fault"), ticket_number)).alias("first_repeat"),
        )
    )
    is_repeat = col("first") == col("first_repeat")
    return _find_violations(
        first_tickets, TICKET_KEY.text("first"), first_ticket_repeat=is_repeat
    )


def audit_business_rules(spark: SparkSession, location: str) -> DataFrame:
    """Return one row per stored record and violated business rule, or no rows if all pass.

    - ``sla_flag``: an order's SLA flag is inconsistent with its status, days and target.
    - ``days_unfinished``: an order that is not completed has completion days.
    - ``resolved_date``: a ticket's resolved date is not its reported date plus resolution time.
    - ``first_ticket_repeat``: a customer's first ticket is flagged as a repeat.
    - ``visit_parent``: a visit references both an order and a ticket, or neither.
    """
    tables = Tables(spark, location)
    tickets = tables.read("fact_fault_tickets")
    violations = [
        _find_order_violations(tables.read("fact_orders")),
        _find_resolved_date_violations(tickets, tables.read("dim_date")),
        _find_first_ticket_violations(tickets),
        _find_violations(
            tables.read("fact_engineer_visits"),
            col("visit_id"),
            visit_parent=~rules.references_one_job("order_id", "ticket_id"),
        ),
    ]
    return reduce(DataFrame.union, violations).distinct()


def _repartition_by_row_count(rows: DataFrame, size: int, *keys: str) -> DataFrame:
    """Repartition by key, scaling the partition count with the row count ``size``. An explicit
    count stops Spark from coalescing partitions based on their compressed size."""
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    return rows.repartition(max(parallelism, size // VALUES_PER_TASK + 1), *keys)


def _is_high_cardinality_id(tables: Tables, table: str, column: str) -> bool:
    """Return whether a column references a large table, checking ``table`` if that is missing."""
    if not (referenced_table := _get_referenced_table(column)):
        return False
    return (
        tables.read(referenced_table if tables.has(referenced_table) else table).count()
        > VALUES_PER_TASK
    )


def _value_counts(tables: Tables, table: str, columns: list[str]) -> DataFrame:
    """Count rows per distinct value of each column, with values cast to string.

    Frequent values are pre-aggregated before the shuffle. High-cardinality IDs rarely repeat and
    would only fill map-side memory, so they are aggregated after the shuffle, except for hot keys.
    """

    def cast_to_string(name: str) -> Column:
        # Adding zero normalizes -0.0 to 0.0, so equal numbers cast to the same string.
        is_double = STAR[table][name].dataType == DoubleType()
        return (col(name) + 0.0 if is_double else col(name)).cast("string").alias(name)

    def unpivot_columns(names: list[str]) -> DataFrame:
        return df.select(*map(cast_to_string, names)).unpivot(
            [], names, *_COLUMN_VALUE_KEY
        )

    def count_values(values: DataFrame) -> DataFrame:
        counts = values.groupBy(_COLUMN_VALUE_KEY).agg(count("*").alias("row_count"))
        return counts.withColumn("table_name", lit(table))

    df = tables.read_indexed(table)
    id_cols = [name for name in columns if _is_high_cardinality_id(tables, table, name)]
    if not id_cols:
        return count_values(unpivot_columns(columns))

    keys_df = df.select(
        *map(cast_to_string, id_cols),
        xxhash64(get_primary_key(table), ROW_INDEX).alias("row"),
    )
    hot_key_hashes = set().union(
        *estimate_salt_counts_per_key_set(
            keys_df, [[name] for name in id_cols], ["row"]
        )
    )
    is_frequent = isnull("value") | key_hash(["value"]).isin(*hot_key_hashes)
    frequent = unpivot_columns(id_cols).filter(is_frequent)
    rare = unpivot_columns(id_cols).filter(~is_frequent)
    if other_cols := [name for name in columns if name not in id_cols]:
        frequent = frequent.union(unpivot_columns(other_cols))
    rare = _repartition_by_row_count(
        rare, df.count() * len(id_cols), *_COLUMN_VALUE_KEY
    )
    return count_values(frequent).union(count_values(rare))


def _aggregate_by_column(
    tables: Tables, counts: DataFrame, columns: dict, *aggregates: Column
) -> DataFrame:
    """Aggregate value counts to one row per listed column, including columns of empty tables."""
    column_keys = [(table, name) for table, names in columns.items() for name in names]
    placeholders = literal_frame(
        tables.spark, column_keys, "table_name string, column_name string"
    )
    return (
        counts.unionByName(placeholders, allowMissingColumns=True)
        .groupBy(_COLUMN_KEY)
        .agg(
            total("row_count").alias("total_rows"),
            total(when(col("value").isNull(), col("row_count"))).alias("null_rows"),
            *aggregates,
        )
    )


def _get_referenced_table(column: str) -> str | None:
    """Return the table referenced by a fact column, or None if the column is not a key."""
    if column.endswith("_date_id"):
        return "dim_date"
    return next((table for table in STAR if get_primary_key(table) == column), None)


def audit_foreign_keys(spark: SparkSession, location: str) -> DataFrame:
    """Count null and orphaned references for each foreign key in the star schema."""
    tables = Tables(spark, location)
    foreign_keys = {
        table: list(filter(_get_referenced_table, FACTS[table].names[1:]))
        for table in FACTS
    }
    target_tables = {
        name: _get_referenced_table(name)
        for names in foreign_keys.values()
        for name in names
    }

    target_map = create_map(
        [lit(item) for pair in target_tables.items() for item in pair]
    )
    references = reduce(
        DataFrame.union,
        (_value_counts(tables, table, names) for table, names in foreign_keys.items()),
    ).withColumn("target", target_map[col("column_name")])
    primary_keys = reduce(
        DataFrame.union,
        (
            tables.read(table).select(
                lit(table).alias("target"),
                col(get_primary_key(table)).cast("string").alias("value"),
            )
            for table in sorted(set(target_tables.values()))
        ),
    )
    # A task holds each key twice: once for deduplication and once for the hash join.
    size = 2 * primary_keys.count()
    references, primary_keys = (
        _repartition_by_row_count(df, size, "target", "value")
        for df in (references, primary_keys)
    )
    key_lookup = (
        primary_keys.distinct().withColumn("found", lit(True)).hint("shuffle_hash")
    )

    is_orphan = col("value").isNotNull() & col("found").isNull()
    return _aggregate_by_column(
        tables,
        references.join(key_lookup, ["target", "value"], "left"),
        foreign_keys,
        total(when(is_orphan, col("row_count"))).alias("orphan_rows"),
        count_if(is_orphan).alias("orphan_keys"),
    )


def audit_category_values(spark: SparkSession, location: str) -> DataFrame:
    """Find non-standard category values that exact matching miscounts, and suggest corrections.

    A standard value is suggested only if it differs solely in ASCII case or surrounding spaces.
    """
    tables = Tables(spark, location)
    standard_values = literal_frame(
        spark,
        [
            (table, name, value.lower(), value)
            for table, columns in CATEGORY_COLUMNS.items()
            for name, values in columns.items()
            for value in values
        ],
        "table_name string, column_name string, folded string, suggested_value string",
    )
    counts = reduce(
        DataFrame.union,
        (
            _value_counts(tables, table, list(names))
            for table, names in CATEGORY_COLUMNS.items()
        ),
    )
    return (
        counts.withColumn("folded", rules.folded("value"))
        .join(broadcast(standard_values), [*_COLUMN_KEY, "folded"], "left")
        .filter(
            col("value").isNotNull() & ~col("value").eqNullSafe(col("suggested_value"))
        )
        .select(
            *_COLUMN_KEY,
            col("value").alias("stray_value"),
            "row_count",
            "suggested_value",
        )
    )


def profile_fact_columns(spark: SparkSession, location: str) -> DataFrame:
    """Return the null count, exact distinct count and top value frequency of each fact column."""
    tables = Tables(spark, location)
    columns = {table: schema.names for table, schema in FACTS.items()}
    counts = (_value_counts(tables, table, names) for table, names in columns.items())
    non_null_count = when(col("value").isNotNull(), col("row_count")).otherwise(0)
    return _aggregate_by_column(
        tables,
        reduce(DataFrame.union, counts),
        columns,
        count("value").alias("distinct_values"),
        F.max(non_null_count).alias("top_value_rows"),
    )
