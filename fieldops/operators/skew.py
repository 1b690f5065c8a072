"""Detect hot keys, which have too many rows for a single task.

These estimates only affect how work is partitioned. Every row is still processed, and results
do not depend on them.
"""

from collections import Counter
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, xxhash64

PROBE_ONE_IN = 1024
MAX_PROBED_ROWS = 32_768
SAMPLED_ROWS_PER_SALT = 4


def get_shuffle_partitions(rows: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def key_hash(keys: Sequence[str]) -> Column:
    """Return a null-safe hash of the key. A collision only causes unnecessary salting."""
    return xxhash64(*keys)


def estimate_salt_counts(
    rows: DataFrame, keys: Sequence[str], row_id: Sequence[str]
) -> dict[int, int]:
    """Estimate how many salt buckets each hot key needs, keyed by its hash.

    Each bucket holds about 4,000 rows or 1/8,000 of the table, whichever is larger. There are thus
    at most 8,192 hot keys, and twice as many buckets, regardless of table size. ``row_id`` lists
    the columns that identify a row; sampling by their hash lets the filter push down to the scan.
    """
    return estimate_salt_counts_per_key_set(rows, [keys], row_id)[0]


def estimate_salt_counts_per_key_set(
    rows: DataFrame, key_sets: Sequence[Sequence[str]], row_id: Sequence[str]
) -> list[dict[int, int]]:
    """Compute ``estimate_salt_counts`` for multiple key sets from a single sample of the rows."""
    if not key_sets:
        return []
    sample_hash = xxhash64(lit("probe"), *row_id)
    sampled_rows = (
        rows.filter(sample_hash.between(0, 2**64 // PROBE_ONE_IN))
        .select(*map(key_hash, key_sets), sample_hash.alias("draw"))
        # Shuffle so that the first rows are an unbiased sample and no single task receives them all.
        .repartition("draw")
        .sortWithinPartitions("draw")
        .take(MAX_PROBED_ROWS)
    )
    return [
        {
            key: count // SAMPLED_ROWS_PER_SALT + 1
            for key, count in Counter(row[index] for row in sampled_rows).items()
            if count >= SAMPLED_ROWS_PER_SALT
        }
        for index in range(len(key_sets))
    ]
