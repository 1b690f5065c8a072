"""Star schema storage: table overwrites, schema validation and view publishing."""

import uuid
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from typing import NamedTuple, Self

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from fieldops import catalog
from fieldops.operators import semantic
from fieldops.sources import files
from fieldops.sources.commits import StoredTable
from fieldops.sources.schemas import DIMENSIONS, FACTS, STAR, get_primary_key
from fieldops.sources.scratch import create_scratch_folder
from fieldops.sources.tables import Tables

# Session config prefix that records which source location each pinned temp view reads.
_DELIVERY_SETTING = "fieldops.delivery"


class View(NamedTuple):
    """A view over a fact and a dimension: its DataFrame builder, SQL and fact count column."""

    build: Callable[[DataFrame, DataFrame], DataFrame]
    statement: str
    sources: tuple[str, str]
    fact_count: str


VIEWS = {
    "vw_sla_compliance": View(
        semantic.sla_compliance,
        catalog.SLA_COMPLIANCE,
        ("fact_orders", "dim_customers"),
        "total_orders",
    ),
    "vw_engineer_fault_performance": View(
        semantic.engineer_fault_performance,
        catalog.ENGINEER_FAULT_PERFORMANCE,
        ("fact_fault_tickets", "dim_engineers"),
        "total_tickets",
    ),
    "vw_monthly_order_trend": View(
        semantic.monthly_order_trend,
        catalog.MONTHLY_ORDER_TREND,
        ("fact_orders", "dim_date"),
        "monthly_orders",
    ),
    "vw_engineer_visit_performance": View(
        semantic.engineer_visit_performance,
        catalog.ENGINEER_VISIT_PERFORMANCE,
        ("fact_engineer_visits", "dim_engineers"),
        "total_visits",
    ),
    "vw_repeat_fault_rate": View(
        semantic.repeat_fault_rate,
        catalog.REPEAT_FAULT_RATE,
        ("fact_fault_tickets", "dim_customers"),
        "total_faults",
    ),
}


class ColumnCheck(NamedTuple):
    """A column's stored and declared types. Either is None if that schema lacks the column."""

    table_name: str
    column_name: str
    ordinal_position: int | None
    data_type: str | None
    declared_type: str | None

    @property
    def is_valid(self) -> bool:
        return self.data_type == self.declared_type


class SchemaMismatch(ValueError):
    """Raised when tables do not match their declared columns and types."""


def check_columns(tables: Tables, names: Iterable[str] = STAR) -> list[ColumnCheck]:
    """Compare each table's file schema with its declared schema, without reading any rows."""

    def check_table(table: str) -> list[ColumnCheck]:
        declared = {field.name: field.dataType.simpleString() for field in STAR[table]}
        stored = tables.stored_types(table)
        positions = {name: position for position, name in enumerate(stored, start=1)}
        return [
            ColumnCheck(
                table, name, positions.get(name), stored.get(name), declared.get(name)
            )
            for name in stored | declared
        ]

    return [
        check
        for checks in run_concurrently(tables.spark, check_table, names)
        for check in checks
    ]


def validate_star_schema(tables: Tables) -> None:
    """Raise ``SchemaMismatch`` unless all seven tables exist and match their declared schemas."""
    missing_tables = [name for name in STAR if not tables.has(name)]
    if missing_tables:
        raise SchemaMismatch(f"{tables.location} lacks {', '.join(missing_tables)}.")
    mismatches = [
        f"{c.table_name}.{c.column_name} is {c.data_type or 'missing'}, "
        f"declared {c.declared_type or 'nowhere'}"
        for c in check_columns(tables)
        if not c.is_valid
    ]
    if mismatches:
        raise SchemaMismatch(f"In {tables.location}: " + "; ".join(mismatches))


class Warehouse(Tables):
    """A star schema at ``location``, by default a scratch folder removed on application exit."""

    def __init__(self, spark: SparkSession, location: str | None = None):
        super().__init__(spark, location or create_scratch_folder(spark))

    @classmethod
    def open(cls, spark: SparkSession, location: str) -> Self:
        """Open a loaded warehouse and register its tables and views for SQL queries."""
        warehouse = cls(spark, location)
        run_concurrently(spark, warehouse.register, STAR)
        warehouse.publish_views()
        return warehouse

    @classmethod
    def for_loading(cls, source: Tables, location: str | None) -> Self:
        """Return the target warehouse. Its location must differ to avoid shadowing the source."""
        warehouse = cls(source.spark, location)
        if warehouse.qualified_location == source.qualified_location:
            raise ValueError(
                f"{location} cannot be both the source and the destination."
            )
        return warehouse

    @classmethod
    def load(
        cls, source: Tables, location: str | None, deduplicate: bool = False
    ) -> Self:
        """Run a full load from ``source``. Nothing is written if schema validation fails."""
        warehouse = cls.for_loading(source, location)
        validate_star_schema(source)
        tables = {name: source.read(name) for name in STAR}
        if deduplicate:
            tables |= {name: source.read_once(name) for name in FACTS}
        warehouse.replace_star(tables, free_of_copies=deduplicate)
        return warehouse

    def replace_star(
        self, tables: Mapping[str, DataFrame], free_of_copies: bool
    ) -> None:
        """Overwrite the dimensions, then the facts. Atomic per table, so rerun if interrupted."""

        def overwrite_table(name: str) -> None:
            self.store(name, tables[name], free_of_copies=free_of_copies)

        for group in (DIMENSIONS, FACTS):
            run_concurrently(self.spark, overwrite_table, group)

    def store(
        self, name: str, df: DataFrame, free_of_copies: bool = False
    ) -> DataFrame:
        """Atomically overwrite a table and return the stored rows."""
        staged, stored_df = self._stage(name, df)
        self.commit(name, staged, free_of_copies)
        return stored_df

    def offer(
        self, name: str, df: DataFrame, validate: Callable[[DataFrame], bool]
    ) -> bool:
        """Overwrite a table if the staged rows pass validation, and return whether they did.

        Readers see the previous contents until the commit. Rejected staged files are deleted.
        """
        staged, staged_df = self._stage(name, df)
        if is_valid := validate(staged_df):
            self.commit(name, staged)
        else:
            (folder,) = staged.folders()
            files.remove(self.spark, folder)
        return is_valid

    def extend(self, name: str, df: DataFrame) -> None:
        """Insert rows with new primary keys. Rewrites the table, so only suits small tables."""
        if not self.has(name):
            self.store(name, df)
        elif not (
            new_df := df.join(self.read(name), get_primary_key(name), "anti")
        ).isEmpty():
            self.store(name, self.read(name).unionByName(new_df))

    def commit(
        self, name: str, staged: StoredTable, free_of_copies: bool = False
    ) -> StoredTable:
        """Commit a table's staged rows, recording whether their keys are known to be unique."""
        if name in STAR:
            catalog.write_schema_file(staged, STAR[name])
        is_deduplicated_fact = free_of_copies and name in FACTS
        signature = self.signature(staged.folders()) if is_deduplicated_fact else None
        committed = staged.noting(files_free_of_copies=signature).commit()
        if self._is_fixed(name):
            self.register(name)
        for view_name, view in VIEWS.items():
            if name in view.sources and self._is_fixed(view_name):
                self.publish(view_name)
        return committed

    def row_counts(self) -> DataFrame:
        """Return the load order and row count of each of the seven tables."""
        count_dfs = (
            self.read(name).agg(
                lit(name).alias("table_name"),
                lit(position).cast("bigint").alias("load_order"),
                count("*").alias("row_count"),
            )
            for position, name in enumerate(STAR, start=1)
        )
        return reduce(DataFrame.union, count_dfs)

    def register(self, table: str) -> DataFrame:
        """Register a table as a temp view of the same name, and return its rows."""
        df = self.read(table)
        if self.stored(table).exists:
            self._define(table, catalog.build_table_sql(self, table))
        else:
            self._fix(table, df)
        return df

    def publish(self, name: str) -> DataFrame:
        """Create or replace one of the views in this session, and return its rows."""
        view = VIEWS[name]
        df = view.build(*map(self.read, view.sources))
        if any(self.stored(table).exists for table in view.sources):
            self._define(
                name, catalog.build_view_sql(self, view.statement, view.sources)
            )
        else:
            self._fix(name, df)
        return df

    def publish_views(self, database: str | None = None) -> None:
        """Create or replace all views so that they reflect later loads by any writer.

        If ``database`` is given, they are visible to every session that shares the catalog.
        """

        def create_view(name: str) -> None:
            view = VIEWS[name]
            self._define(
                name,
                catalog.build_view_sql(self, view.statement, view.sources),
                database,
            )

        run_concurrently(self.spark, create_view, VIEWS)

    def _stage(self, name: str, df: DataFrame) -> tuple[StoredTable, DataFrame]:
        if name in STAR:
            df = df.select(STAR[name].names).to(STAR[name])
        staged = self.stored(name).stage(df).afresh().noting(load=uuid.uuid4().hex)
        return staged, staged.read(df.schema)

    def _define(self, name: str, query: str, database: str | None = None) -> None:
        catalog.create_view(self, name, query, database)
        if database is None:
            self.spark.conf.unset(f"{_DELIVERY_SETTING}.{name}")

    def _fix(self, name: str, df: DataFrame) -> None:
        """Pin a temp view to source files. They are immutable, so no commit lookup is needed."""
        df.createOrReplaceTempView(name)
        self.spark.conf.set(f"{_DELIVERY_SETTING}.{name}", self.qualified_location)

    def _is_fixed(self, name: str) -> bool:
        return (
            self.spark.conf.get(f"{_DELIVERY_SETTING}.{name}", None)
            == self.qualified_location
        )


def run_concurrently(
    spark: SparkSession, func: Callable, tables: Iterable[str]
) -> list:
    """Run ``func`` for each table concurrently, so small tables do not leave executors idle."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), name) for name in tables
        ]
        return [future.result() for future in futures]
