"""Column expressions shared by the corpus operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, crc32, lit, transform, xxhash64

NUM_FOLDS = 5
_NULL_ID_SENTINEL = 2**63 - 1


def text_or_empty(text: Column | str = "text") -> Column:
    return coalesce(text, lit(""))


def id_sort_key(id_column: str = "doc_id") -> Column:
    """Return a non-null sort and join key. Null ids map to a sentinel that sorts last."""
    return coalesce(col(id_column).cast("bigint"), lit(_NULL_ID_SENTINEL))


def text_version() -> Column:
    """Hash the text to distinguish rows with different texts but the same or a null id."""
    return xxhash64(text_or_empty())


def is_held_out() -> Column:
    """Check whether a document is in the 20% evaluation split. Null ids are excluded."""
    return _fold().eqNullSafe(0)


def is_for_training() -> Column:
    """Check whether a document is in the training split. Null ids are excluded."""
    return _fold() != 0


def _fold() -> Column:
    return crc32(col("doc_id").cast("string").cast("binary")) % NUM_FOLDS


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(df: DataFrame, struct_expr: Column) -> DataFrame:
    """Compute a struct once per row and add each of its fields as a column."""
    name = unique_column_name(df, "_result")
    df = df.withColumn(name, struct_expr)
    fields = df.schema[name].dataType.names
    return df.withColumns({field: col(name)[field] for field in fields}).drop(name)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if a lambda in ``body`` uses it."""
    return transform(array(value), lambda x: body(x))[0]
