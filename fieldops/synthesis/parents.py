"""Random foreign key assignment that preserves referential integrity in synthetic facts."""

from dataclasses import dataclass
from datetime import date
from itertools import accumulate
from typing import Protocol

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, pmod, xxhash64

from fieldops.functions.dates import date_key
from fieldops.functions.draws import SeededRandom
from fieldops.functions.keys import KeyFormat
from fieldops.sources.literals import literal_frame

# Number of hash buckets used to index stored keys. Each is sorted independently.
NUMBERING_BUCKETS = 4096
# Broadcast up to this many keys (about 10 MB) to avoid a shuffle.
MAX_BROADCAST_KEYS = 250_000


class ParentKeys(Protocol):
    def assign(self, rows: DataFrame, column: str, rng: SeededRandom) -> DataFrame:
        """Add a foreign key column, sampling the parent's keys uniformly with replacement."""


@dataclass(frozen=True)
class SequentialKeys:
    """Keys numbered 1 to ``count``, which can be sampled without a join."""

    key_format: KeyFormat
    count: int

    def assign(self, rows: DataFrame, column: str, rng: SeededRandom) -> DataFrame:
        return rows.withColumn(
            column, self.key_format.text(rng.integer(column, 1, self.count))
        )


@dataclass(frozen=True)
class DateKeys:
    """Date keys from ``first`` to ``last``, inclusive."""

    first: date
    last: date

    def assign(self, rows: DataFrame, column: str, rng: SeededRandom) -> DataFrame:
        return rows.withColumn(column, date_key(rng.day(column, self.first, self.last)))


class StoredKeys:
    """Keys from a single-column DataFrame. They must be unique but need not be contiguous.

    Each key gets a contiguous index, and rows are joined on a randomly sampled index. Indexes
    depend only on the key values, not on storage or partitioning. An empty key set yields nulls.
    """

    def __init__(self, keys_df: DataFrame):
        bucket = pmod(xxhash64("key"), NUMBERING_BUCKETS)
        bucketed_df = keys_df.toDF("key").dropna().withColumn("bucket", bucket)
        sizes = dict(sorted(bucketed_df.groupBy("bucket").count().collect()))
        *offsets, self._count = accumulate(sizes.values(), initial=0)
        offsets_df = literal_frame(
            keys_df.sparkSession,
            zip(sizes, offsets, strict=True),
            "bucket bigint, start bigint",
        )
        row_number = F.row_number().over(Window.partitionBy("bucket").orderBy("key"))
        joined_df = bucketed_df.join(broadcast(offsets_df), "bucket")
        self._numbered = joined_df.select(
            (col("start") + row_number).alias("_drawn"), "key"
        )

    def assign(self, rows: DataFrame, column: str, rng: SeededRandom) -> DataFrame:
        keys_df = self._numbered.withColumnRenamed("key", column)
        if self._count <= MAX_BROADCAST_KEYS:
            keys_df = broadcast(keys_df)
        indexed_df = rows.withColumn("_drawn", rng.integer(column, 1, self._count))
        return indexed_df.join(keys_df, "_drawn", "left").drop("_drawn")


def assign_exclusive_foreign_key(
    rows: DataFrame,
    first_fk: tuple[str, ParentKeys],
    second_fk: tuple[str, ParentKeys],
    share: float,
    rng: SeededRandom,
) -> DataFrame:
    """Set exactly one of two (column, parent) foreign keys, the first with probability ``share``."""
    use_first = rng.chance(f"{first_fk[0]} or {second_fk[0]}", share)
    first_df, second_df = (
        parent.assign(rows.filter(condition), column, rng)
        for (column, parent), condition in (
            (first_fk, use_first),
            (second_fk, ~use_first),
        )
    )
    return first_df.unionByName(second_df, allowMissingColumns=True)
