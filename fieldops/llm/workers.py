"""Helpers for running Python functions on executors over size-limited Arrow batches of text."""

import io
import threading
import zipfile
from collections.abc import Callable, Iterator
from pathlib import Path
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType

from fieldops.llm.columns import text_or_empty
from fieldops.sources import files
from fieldops.sources.scratch import create_scratch_folder

# Vectorized code uses tens of bytes per character and is fastest when that fits in the CPU cache.
SLICE_BYTES = 1 << 18

Built = TypeVar("Built")

_PACKAGE = Path(__file__).resolve().parents[1]
_ARCHIVE = "fieldops-modules.zip"
_ship_lock = threading.Lock()
# Per-process cache reused across tasks: module name -> (file content, object built from it).
_worker_cache: dict[str, tuple[bytes, object]] = {}


def valid_text(text: Column | str = "text") -> Column:
    """Return valid UTF-8 text, replacing null with an empty string and bad bytes with U+FFFD."""
    return make_valid_utf8(text_or_empty(text))


def iter_slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield consecutive row slices of up to ``max_bytes``. An oversized text gets its own slice."""
    end_offsets = np.cumsum(
        pc.binary_length(texts).fill_null(0).to_numpy(), dtype=np.int64
    )
    start = 0
    while start < len(texts):
        offset = end_offsets[start - 1] if start else 0
        stop = max(
            start + 1,
            int(np.searchsorted(end_offsets, offset + max_bytes, side="right")),
        )
        yield slice(start, stop)
        start = stop


def make_batch_udf(
    spark: SparkSession,
    func: Callable[..., pa.Array | list],
    return_type: str,
    slice_bytes: int = SLICE_BYTES,
) -> Callable[..., Column]:
    """Create a UDF from a function of Arrow arrays. The first array must be the text column.

    ``func`` is called once per slice and must return one value per row.
    """
    _ship_package(spark)
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def apply_in_slices(*columns: pa.Array) -> pa.Array:
        _release_memory_for(func)
        chunks = [
            pa.array(func(*(column[row_slice] for column in columns)), arrow_type)
            for row_slice in iter_slices(columns[0], slice_bytes)
        ]
        return pa.chunked_array(chunks, arrow_type).combine_chunks()

    # Mark as nondeterministic so a filter on the result does not rerun the UDF in a second worker.
    return arrow_udf(apply_in_slices, spark_type).asNondeterministic()


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[list]],
    schema: str,
) -> DataFrame:
    """Run ``mapInArrow`` with a function that yields lists of columns in schema order."""
    _ship_package(df.sparkSession)
    arrow_schema = to_arrow_schema(DataType.fromDDL(schema))

    def apply_to_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _release_memory_for(func)
        for columns in func(batches):
            yield pa.record_batch(
                list(map(pa.array, columns, arrow_schema.types)), arrow_schema
            )

    return df.mapInArrow(apply_to_batches, schema)


def map_groups(
    df: DataFrame, key: str, func: Callable[[pa.Table], list], schema: str
) -> DataFrame:
    """Run ``applyInArrow`` with a function that returns a list of columns in schema order.

    The caller must ensure that every group fits in memory.
    """
    _ship_package(df.sparkSession)
    arrow_schema = to_arrow_schema(DataType.fromDDL(schema))

    def apply_to_group(group: pa.Table) -> pa.Table:
        _release_memory_for(func)
        return pa.table(func(group), schema=arrow_schema)

    return df.groupBy(key).applyInArrow(apply_to_group, schema)


def to_struct_array(**fields: pa.Array | np.ndarray | list) -> pa.StructArray:
    return pa.StructArray.from_arrays(
        list(map(pa.array, fields.values())), list(fields)
    )


def get_or_build_cached(build: Callable[[bytes], Built], content: bytes) -> Built:
    """Return ``build(content)``, cached in the worker process until another operator runs there."""
    if _worker_cache.get(build.__module__, (None,))[0] != content:
        _worker_cache[build.__module__] = content, build(content)
    return _worker_cache[build.__module__][1]


def _release_memory_for(func: Callable) -> None:
    if _worker_cache and func.__module__ not in _worker_cache:
        _worker_cache.clear()
    pa.default_memory_pool().release_unused()


def _ship_package(spark: SparkSession) -> None:
    """Send this package to the executors, once per application, so it need not be installed."""
    sc = spark.sparkContext
    with _ship_lock:
        # If the package is not a directory, it came from an archive that Spark already distributes.
        if not _PACKAGE.is_dir() or any(
            path.endswith(_ARCHIVE) for path in sc.listFiles
        ):
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w", strict_timestamps=False) as archive:
            for module in _PACKAGE.rglob("*.py"):
                archive.write(module, module.relative_to(_PACKAGE.parent))
        path = f"{create_scratch_folder(spark)}/{_ARCHIVE}"
        files.write_bytes(spark, path, buffer.getvalue())
        sc.addPyFile(files.qualify_path(spark, path))
