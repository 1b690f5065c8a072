"""Repair the data quality issues found by the audits and log every change."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, col, explode, lit, struct, when

from fieldops.domain import CATEGORY_COLUMNS
from fieldops.functions import rules
from fieldops.operators.calendar import with_calendar
from fieldops.sources.schemas import DIMENSIONS, FACTS, STAR, get_primary_key
from fieldops.sources.scratch import materialize, release
from fieldops.sources.tables import Tables
from fieldops.warehouse import Warehouse

CHANGE_LOG = "cleaning_log"


def clean_star_schema(
    spark: SparkSession, location: str, output: str | None = None
) -> DataFrame:
    """Write a cleaned copy of the star schema to ``output`` and return a cell-level change log.

    Deduplicates rows, standardizes category values, and recomputes order completion days, SLA flags
    and ticket resolved dates. Orphaned customer, engineer and exchange keys get placeholder
    dimension rows. Cleaning is idempotent.
    """
    source = Tables(spark, location)
    warehouse = Warehouse.for_loading(source, output)
    tables, changes = {}, []
    for name in STAR:
        df = source.read_once(name) if name in FACTS else source.read(name)
        tables[name] = _repair_rows(df, name, source)
        changes.append(_find_changed_cells(source, name))
    placeholders = {
        name: materialize(_find_orphan_keys(source, name))
        for name in DIMENSIONS
        if name != "dim_date"
    }
    for name, orphan_keys in placeholders.items():
        tables[name] = tables[name].unionByName(orphan_keys, allowMissingColumns=True)
        key = get_primary_key(name)
        null_string = lit(None).cast("string")
        changes.append(orphan_keys.select(lit(name), key, lit(key), null_string, key))
    warehouse.replace_star(tables, free_of_copies=True)
    change_log = warehouse.store(
        CHANGE_LOG, reduce(DataFrame.union, changes).distinct()
    )
    release(*placeholders.values())
    return change_log


def _repair_rows(df: DataFrame, table: str, source: Tables) -> DataFrame:
    for name, standard_values in CATEGORY_COLUMNS.get(table, {}).items():
        df = df.withColumn(name, rules.standardize_value(name, standard_values))
    if table == "fact_orders":
        days_col = "actual_completion_days"
        df = df.withColumn(
            days_col, rules.completion_days("status", days_col)
        ).withColumn(
            "sla_breached", rules.sla_breached("status", days_col, "sla_target_days")
        )
    elif table == "fact_fault_tickets":
        with_dates = with_calendar(
            df, source.read("dim_date"), "reported_date_id", "full_date"
        )
        derived_date_key = rules.resolved_date_key("full_date", "resolution_time_hours")
        df = with_dates.withColumn(
            "resolved_date_id", coalesce(derived_date_key, "resolved_date_id")
        )
    return df


def _find_changed_cells(source: Tables, table: str) -> DataFrame:
    """Diff raw and repaired rows before deduplication, so only the few changes need a shuffle."""

    def diff_column(name: str) -> Column:
        old, new = col("old")[name], col(name)
        log_entry = array(lit(name), old.cast("string"), new.cast("string"))
        return when(~old.eqNullSafe(new), log_entry)

    repaired = _repair_rows(
        source.read(table).withColumn("old", struct("*")), table, source
    )
    cell = explode(array(*map(diff_column, STAR[table].names[1:]))).alias("cell")
    return (
        repaired.select(col(get_primary_key(table)).cast("string"), cell)
        .dropna(subset="cell")
        .select(lit(table), get_primary_key(table), *(col("cell")[i] for i in range(3)))
        .toDF("table_name", "record_id", "column_name", "old_value", "new_value")
    )


def _find_orphan_keys(source: Tables, dimension: str) -> DataFrame:
    key = get_primary_key(dimension)
    fact_keys = (
        source.read(fact, key) for fact, schema in FACTS.items() if key in schema.names
    )
    referenced_keys = reduce(DataFrame.union, fact_keys).dropna().distinct()
    return referenced_keys.join(source.read(dimension), key, "anti")
