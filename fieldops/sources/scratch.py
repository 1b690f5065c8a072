"""Materialization and caching of intermediate results, tolerant of executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from fieldops.sources import files

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def shared_root(spark: SparkSession) -> str:
    """Where scratch folders go. Only on a single machine may ``spark.checkpoint.dir`` be unset."""
    sc = spark.sparkContext
    if (
        checkpoint_dir := spark.conf.get("spark.checkpoint.dir", None)
        or sc.getCheckpointDir()
    ):
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach."
        )
    return f"file:{tempfile.gettempdir()}"


def create_scratch_folder(spark: SparkSession) -> str:
    """Make a new folder under ``spark.checkpoint.dir`` that lasts until the application ends."""
    return files.create_temp_folder(spark, shared_root(spark))


def materialize(rows: DataFrame) -> DataFrame:
    """Write the DataFrame to shared storage and read it back, so it is computed only once.

    This truncates the lineage and survives executor loss. Unlike ``checkpoint()``, it also gives
    the optimizer accurate size statistics, so each iteration gets a suitable join strategy.
    """
    folder = create_scratch_folder(rows.sparkSession)
    rows.write.parquet(f"{folder}/rows")
    materialized_df = rows.sparkSession.read.schema(rows.schema).parquet(
        f"{folder}/rows"
    )
    _folders[materialized_df] = folder
    return materialized_df


def release(*dfs: DataFrame) -> None:
    """Delete ``materialize`` results that will not be read again. Other DataFrames are ignored."""
    for df in dfs:
        if folder := _folders.pop(df, None):
            files.remove(df.sparkSession, folder)


@contextmanager
def transient_shuffles(spark: SparkSession) -> Iterator[None]:
    """Clean up shuffle files as each query ends instead of waiting for garbage collection."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP)
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP, previous_value)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist the DataFrame for the duration of the context. Lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()
