"""Helpers for writing test tables, querying DuckDB, and comparing results."""

import math
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import date, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from fieldops.jobs import Job, get_reference_sql
from fieldops.sources.schemas import SCHEMAS, STAR

FIRST_DAY = date(2024, 1, 1)
DAYS = [FIRST_DAY + timedelta(days=offset) for offset in range(731)]


def key_of_day(day: date) -> int:
    return int(f"{day:%Y%m%d}")


CALENDAR = [
    (
        key_of_day(day),
        day,
        day.day,
        day.month,
        f"{day:%B}",
        math.ceil(day.month / 3),
        day.year,
        f"{day:%A}",
        day.isoweekday() in (6, 7),
    )
    for day in DAYS
]


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.unset(name)
            if value is not None:
                spark.conf.set(name, value)


def write_table(path: Path, name: str, rows: Iterable[Mapping | tuple]) -> None:
    """Write one Parquet file. Tuples must have every column; missing mapping keys become null."""
    schema = to_arrow_schema(SCHEMAS[name])
    records = [
        row if isinstance(row, Mapping) else dict(zip(schema.names, row, strict=True))
        for row in rows
    ]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def write_tables(output_dir: Path, **tables: Iterable[Mapping | tuple]) -> str:
    """Write ``dim_date``, the given tables and empty tables for the rest; return the location."""
    tables = {"dim_date": CALENDAR} | tables
    for name in SCHEMAS:
        write_table(output_dir / f"{name}.parquet", name, tables.get(name, []))
    return str(output_dir)


def read_records(location: str, name: str) -> list[dict]:
    return pq.read_table(f"{location}/{name}.parquet").to_pylist()


def write_with_modified_future(
    output_dir: Path, location: str, fact: str, cutoff: int, overrides: dict
) -> str:
    """Copy the star schema, overriding values in fact rows on or after the cutoff date key."""
    tables = {name: read_records(location, name) for name in STAR}
    date_col = next(name for name in STAR[fact].names if name.endswith("_date_id"))
    tables[fact] = [
        row | overrides if (row[date_col] or 0) >= cutoff else row
        for row in tables[fact]
    ]
    return write_tables(output_dir, **tables)


def query_duckdb(location: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(location) / f"{name}.parquet"
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(
                    f"CREATE VIEW {name} AS FROM read_parquet('{files}')"
                )
        return pa.table(connection.sql(sql))


def as_tuples(rows: DataFrame | pa.Table | Iterable[tuple]) -> list[tuple]:
    if isinstance(rows, DataFrame):
        rows = rows.toArrow()
    if isinstance(rows, pa.Table):
        return list(zip(*(values.to_pylist() for values in rows.columns), strict=True))
    return [tuple(row) for row in rows]


def _tables_equal(left: pa.Table, right: pa.Table) -> bool:
    sort_keys = [(name, "ascending") for name in left.schema.names]
    same_columns = left.schema.names == right.schema.names
    return (
        same_columns
        and left.sort_by(sort_keys).columns == right.sort_by(sort_keys).columns
    )


def assert_same_rows(actual, expected) -> None:
    """Assert that rows match in any order, comparing floats to nine significant digits."""
    both_tables = isinstance(actual, pa.Table) and isinstance(expected, pa.Table)
    if both_tables and _tables_equal(actual, expected):
        return

    def sort_rows(rows) -> list[tuple]:
        def floats_last_key(row: tuple) -> list:
            values = sorted(enumerate(row), key=lambda cell: isinstance(cell[1], float))
            return [(index, value is not None, value) for index, value in values]

        return sorted(as_tuples(rows), key=floats_last_key)

    def values_equal(left, right) -> bool:
        if isinstance(left, float) and isinstance(right, float):
            return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
        return left == right

    actual = sort_rows(actual)
    expected = sort_rows(expected)
    for row, expected_row in zip(actual, expected, strict=False):
        assert len(row) == len(expected_row) and all(
            map(values_equal, row, expected_row)
        ), f"{row} is not {expected_row}"
    assert len(actual) == len(expected), f"{len(actual)} rows, not {len(expected)}"


def assert_matches_reference_sql(job: Job, result: DataFrame, location: str) -> None:
    """Assert that columns, types and rows match the job's reference SQL run on ``location``."""
    actual = result.toArrow()
    expected = query_duckdb(location, get_reference_sql(job))
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert_same_rows(actual, expected)
