"""Skew-resistant joins from fact tables to lookup tables of any size."""

from collections import defaultdict
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    call_function,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    get,
    lit,
    pmod,
    sequence,
    shiftright,
    sort_array,
    struct,
    when,
    xxhash64,
)

from fieldops.functions.measures import Measure
from fieldops.operators.skew import estimate_salt_counts, key_hash

# Spark estimates table size from compressed files, so millions of ids can appear broadcastable.
MAX_BROADCAST_ROWS = 100_000

_BLOOM_KEYS_PER_WORD = 2
_BLOOM_MAX_WORDS = 1 << 19


def avoid_broadcast_if_large(table: DataFrame, rows: int) -> DataFrame:
    """Hint a shuffle hash join if ``rows``, an upper bound on size, is too large to broadcast."""
    return table.hint("shuffle_hash") if rows > MAX_BROADCAST_ROWS else table


def fits_broadcast(table: DataFrame, rows: int = 0) -> bool:
    """Whether the table is under ``spark.sql.autoBroadcastJoinThreshold``, by Spark's estimate.

    Where its ``rows`` have been counted, they must be few too.
    """
    if rows > MAX_BROADCAST_ROWS:
        return False
    threshold = (
        table.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        int(str(table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
        <= threshold
    )


def bloom_might_contain(keys: DataFrame, key: str, rows: int) -> Column:
    """Build a Bloom filter predicate over ``keys`` so that most rows can skip a join.

    The filter uses one hash function and a bitmap sized for ``rows`` keys, capped at 4 MB. It
    can return false positives but never false negatives.
    """
    num_words = min(rows // _BLOOM_KEYS_PER_WORD + 1, _BLOOM_MAX_WORDS)
    word_index = pmod(shiftright(xxhash64(key), 6), num_words).cast("int")
    bit_index = pmod(xxhash64(key), 64).cast("int")
    bit_mask = call_function("shiftleft", lit(1).cast("bigint"), bit_index)
    zero_words = keys.sparkSession.range(num_words).select("id", lit(0))
    bitmap = (
        keys.select(word_index.alias("word"), bit_mask.alias("bits"))
        .union(zero_words)
        .groupBy("word")
        .agg(bit_or("bits").alias("bits"))
        .select(sort_array(collect_list(struct("word", "bits")))["bits"])
    )
    return get(bitmap.scalar(), word_index).bitwiseAND(bit_mask) != 0


def aggregate_by_dimension(
    facts: DataFrame,
    dimension: DataFrame,
    on: Sequence[str],
    by: Sequence[str],
    measures: Mapping[str, Measure],
) -> DataFrame:
    """Left-join facts to a dimension and aggregate the measures by columns from either side.

    Spark broadcasts a small dimension, so only the final groups are shuffled. For a large one,
    facts are pre-aggregated by join key so that even a hot key contributes few rows to the join.
    Unmatched facts get null dimension columns, which are grouped like any other value.
    """
    aggregates = [measure.aggregate.alias(name) for name, measure in measures.items()]
    dimension = dimension.select(
        *on, *(name for name in by if name not in facts.columns)
    )
    if not fits_broadcast(dimension):
        fact_group_columns = [name for name in by if name not in dimension.columns]
        facts = facts.groupBy(*on, *fact_group_columns).agg(*aggregates)
        aggregates = [
            measure.merge(name).alias(name) for name, measure in measures.items()
        ]
    return facts.join(dimension, list(on), "left").groupBy(*by).agg(*aggregates)


def look_up(
    rows: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    row_id: Sequence[str],
    how: str = "left",
    probe: DataFrame | None = None,
    table_rows: int = 0,
) -> DataFrame:
    """Join ``rows`` to a lookup table that has one row per join key.

    Spark broadcasts a small table. For a large one, hot keys (including null) are salted: their
    rows are distributed by ``row_id`` and the matching lookup rows are replicated for each salt.
    ``how`` is left, inner, semi or anti. ``probe`` is a cheaper DataFrame to sample for hot keys,
    with the same keys and row ids, such as the input to an earlier join. ``table_rows`` is the
    lookup table's row count, if known.
    """
    on = list(on)
    if rows.select(on).dtypes != table.select(on).dtypes:
        raise TypeError(f"The two sides have different types for {', '.join(on)}.")
    if fits_broadcast(table, table_rows):
        return rows.join(table, on, how)
    salt_counts = estimate_salt_counts(rows if probe is None else probe, on, row_id)
    return salted_join(
        rows, avoid_broadcast_if_large(table, table_rows), on, row_id, salt_counts, how
    )


def salted_join(
    rows: DataFrame,
    table: DataFrame,
    on: list[str],
    row_id: Sequence[str],
    salt_counts: Mapping[int, int],
    how: str = "left",
) -> DataFrame:
    """Join like ``look_up``, using precomputed salt counts for the hot keys."""
    if not salt_counts:
        return rows.join(table, on, how)
    return join_on_salted_key(rows, table, on, row_id, salt_counts, how)


def join_on_salted_key(
    rows: DataFrame,
    table: DataFrame,
    on: list[str],
    row_id: Sequence[str],
    salt_counts: Mapping[int, int],
    how: str,
) -> DataFrame:
    """Join on the key plus a salt column, even when there are no hot keys."""

    def with_salt(df: DataFrame, salt: Column) -> DataFrame:
        df = df.withColumn("_key", key_hash(on)).withColumn(
            "_shares", _shares("_key", salt_counts)
        )
        return df.withColumn("_salt", salt).drop("_key", "_shares")

    salted_rows = with_salt(rows, pmod(F.hash(*row_id), "_shares"))
    replicated_table = with_salt(table, explode(sequence(lit(0), col("_shares") - 1)))
    return salted_rows.join(replicated_table, [*on, "_salt"], how).drop("_salt")


def _shares(hash_column: str, salt_counts: Mapping[int, int]) -> Column:
    """Return a key's salt count, rounded up to a power of two to limit the number of IN lists."""
    keys_by_salt_count = defaultdict(list)
    for key, salt_count in salt_counts.items():
        keys_by_salt_count[1 << (salt_count - 1).bit_length()].append(f"{key}L")
    cases = (
        when(expr(f"{hash_column} IN ({', '.join(keys)})"), n)
        for n, keys in keys_by_salt_count.items()
    )
    return coalesce(*cases, lit(1))
