"""Near-duplicate detection using SimHash fingerprints and pigeonhole blocking.

When split into blocks, two fingerprints that differ in at most k bits match on all but at most k
blocks (Manku, Jain and Das Sarma, 2007). Fingerprints are therefore bucketed by each combination of
blocks, and Hamming distance is only checked within a bucket.

Identical fingerprints are deduplicated first. A bucket too large for one task is split by the same
rule on the bits where its members still differ, and each bucket emits a spanning forest rather than
all pairs. These optimizations preserve the connected components.
"""

from collections.abc import Iterator
from functools import reduce
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    bit_and,
    bit_or,
    bitwise_not,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    format_string,
    isnull,
    lit,
    monotonically_increasing_id,
    row_number,
    sequence,
    size,
    struct,
    to_json,
    transform,
    xxhash64,
)
from xxhash import xxh64_intdigest

from fieldops.llm.columns import (
    id_sort_key,
    let,
    text_or_empty,
    text_version,
    unique_column_name,
)
from fieldops.llm.workers import make_batch_udf, map_batches
from fieldops.operators.graphs import connected_components
from fieldops.operators.joins import look_up
from fieldops.operators.skew import get_shuffle_partitions
from fieldops.sources.scratch import materialize, release

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
MAX_BUCKET = 4096

_BITS = 64
_SEED = 42
_SHINGLES_PER_BATCH = 1 << 15
# The block count grows while the expected number of unrelated fingerprints per bucket exceeds
# _COLLISIONS_PER_BUCKET, as long as each fingerprint maps to at most _MAX_TABLES buckets.
_COLLISIONS_PER_BUCKET = 4
_MAX_TABLES = 512
# Expected sample size for a bucket at the size limit, used to distinguish it from small buckets.
_PROBED_PER_BUCKET = 128
_BUCKET_KEY = ["mask", "value"]


def near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's ``doc_id``, hex ``fingerprint`` and ``component_id``.

    Documents are linked if their fingerprints differ in at most ``max_distance`` bits, and
    ``component_id`` is the smallest id in the connected component. Null, empty and blank texts have
    fingerprint zero and are linked as usual. Rows with null ids are also linked, and a group of
    only such rows has a null ``component_id``. Other columns are dropped.
    """
    rows = _assign_groups(documents, shingle_words, max_distance)
    groups = rows.groupBy("group").agg(
        F.min("doc_id").alias("least"), count("*").alias("size")
    )
    duplicate_groups = materialize(groups.filter(col("size") > 1))
    return look_up(rows, duplicate_groups, ["group"], row_id=["row"]).select(
        "doc_id",
        format_string("%016x", "fingerprint").alias("fingerprint"),
        coalesce("least", "doc_id").alias("component_id"),
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per group from ``near_duplicate_groups``, with its original columns.

    The row with the smallest id is kept. Ties are broken deterministically by row content.
    """
    key = unique_column_name(documents, "_key")
    keys_to_keep = (
        _assign_groups(documents, shingle_words, max_distance)
        .groupBy("group")
        .agg(F.min(array(id_sort_key(), "version")).alias(key))
        .select(key)
    )
    other_columns = (
        f"`{name.replace('`', '``')}`" for name in documents.drop("text").columns
    )
    dedup_window = Window.partitionBy(key).orderBy(
        to_json(struct(*other_columns)), isnull("text")
    )
    rank_name = unique_column_name(documents, "_copy")
    return (
        documents.withColumn(key, array(id_sort_key(), text_version()))
        .withColumn(rank_name, row_number().over(dedup_window))
        .filter(col(rank_name) == 1)
        .join(keys_to_keep, key, "semi")
        .drop(key, rank_name)
    )


def simhash(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Compute a signed 64-bit fingerprint by bitwise majority vote over the text's shingle hashes.

    Lowercasing and whitespace splitting are ASCII-only. A text shorter than ``shingle_words`` words
    forms a single shingle.
    """
    words = text.lower().split()
    shifted = (
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    )
    hashes = map(
        xxh64_intdigest, map(b" ".join, zip(*shifted, strict=False)), repeat(_SEED)
    )
    bit_counts = np.zeros(_BITS, np.int64)
    num_shingles = 0
    while len(batch := np.fromiter(islice(hashes, _SHINGLES_PER_BATCH), "<u8")):
        bit_counts += (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, _BITS)
            .sum(axis=0, dtype=np.uint16)
        )
        num_shingles += len(batch)
    return int(np.packbits(2 * bit_counts > num_shingles).view("<i8")[0])


def link_fingerprints(
    fingerprints: DataFrame, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """Return enough edges to connect all distinct ``fingerprint`` values within ``max_distance``."""
    if not 0 <= max_distance < _BITS // 2:
        raise ValueError(f"max_distance must be from 0 to {_BITS // 2 - 1}.")
    masks = block_masks(fingerprints.count(), max_distance)
    # The input is small but each row explodes into many, so partition by count rather than size.
    repartitioned = fingerprints.repartition(
        get_shuffle_partitions(fingerprints), "fingerprint"
    )
    members = _assign_buckets(repartitioned, lit(masks).cast("array<bigint>"))
    buckets = (
        _split_oversized_buckets(members, max_distance)
        .groupBy(_BUCKET_KEY)
        .agg(collect_list("fingerprint").alias("members"))
        .filter(size("members") > 1)
    )

    def verify_candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch in batches:
            yield _spanning_forest(batch["members"], max_distance)

    return map_batches(
        buckets.select("members"), verify_candidates, "source bigint, target bigint"
    )


def block_masks(num_fingerprints: int, max_distance: int) -> list[int]:
    """Return signed masks such that fingerprints within ``max_distance`` match under at least one.

    More blocks give wider masks but more of them, so the block count scales with ``num_fingerprints``.
    """
    masks = []
    for num_blocks in range(max_distance + 1, _BITS + 1):
        blocks = [
            sum(1 << bit for bit in range(start, _BITS, num_blocks))
            for start in range(num_blocks)
        ]
        block_combinations = combinations(blocks, num_blocks - max_distance)
        candidate_masks = list(islice(map(sum, block_combinations), _MAX_TABLES + 1))
        if len(candidate_masks) > _MAX_TABLES:
            break
        masks = candidate_masks
        if num_fingerprints <= _COLLISIONS_PER_BUCKET << min(
            mask.bit_count() for mask in masks
        ):
            break
    return np.array(masks, np.uint64).view(np.int64).tolist()


def _assign_groups(
    documents: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's id, text version, fingerprint and ``group`` (a representative fingerprint)."""
    fingerprint_udf = make_batch_udf(
        documents.sparkSession,
        lambda texts: [simhash(text, shingle_words) for text in texts.to_pylist()],
        "bigint",
    )
    rows = materialize(
        documents.select(
            "doc_id",
            text_version().alias("version"),
            fingerprint_udf(text_or_empty().cast("binary")).alias("fingerprint"),
            monotonically_increasing_id().alias("row"),
        )
    )
    distinct_fingerprints = materialize(rows.select("fingerprint").distinct())
    components = connected_components(
        link_fingerprints(distinct_fingerprints, max_distance)
    )
    joined = look_up(
        rows, components.toDF("fingerprint", "group"), ["fingerprint"], row_id=["row"]
    )
    grouped = materialize(joined.withColumn("group", coalesce("group", "fingerprint")))
    release(rows, distinct_fingerprints, components)
    return grouped


def _assign_buckets(fingerprints: DataFrame, masks: Column) -> DataFrame:
    masked = col("fingerprint").bitwiseAND(col("mask"))
    return fingerprints.select("fingerprint", explode(masks).alias("mask")).withColumn(
        "value", masked
    )


def _split_oversized_buckets(members: DataFrame, max_distance: int) -> DataFrame:
    """Return the bucket members, splitting any bucket too large for one task into smaller ones."""
    # A bucket that varies in at most max_distance bits cannot be split, but holds at most
    # 2**max_distance members.
    limit = max(MAX_BUCKET, 2**max_distance)
    candidates = materialize(_estimate_oversized_buckets(members, limit))
    if candidates.isEmpty():
        release(candidates)
        return members

    finalized = [
        look_up(members, candidates, _BUCKET_KEY, row_id=["fingerprint"], how="anti")
    ]
    members = materialize(
        look_up(members, candidates, _BUCKET_KEY, row_id=["fingerprint"], how="semi")
    )
    differing_bits = bit_or("fingerprint").bitwiseXOR(bit_and("fingerprint"))
    while True:
        sizes = members.groupBy(_BUCKET_KEY).agg(
            count("*").alias("size"), differing_bits.alias("free")
        )
        oversized = materialize(sizes.filter(col("size") > limit).drop("size"))
        if oversized.isEmpty():
            release(oversized)
            return reduce(DataFrame.unionByName, finalized, members)
        refined_masks = oversized.select(
            *_BUCKET_KEY, _refine_masks(col("free"), max_distance).alias("finer")
        )
        with_masks = materialize(
            look_up(members, refined_masks, _BUCKET_KEY, row_id=["fingerprint"])
        )
        release(members, oversized)
        finalized.append(with_masks.filter(isnull("finer")).drop("finer"))
        members = materialize(_assign_buckets(with_masks, col("finer")).distinct())


def _estimate_oversized_buckets(members: DataFrame, limit: int) -> DataFrame:
    """Estimate which buckets exceed half of ``limit`` from a sample, avoiding a full shuffle.

    This only affects how work is split: a missed bucket is still verified in full. The chance of a
    miss is under one in a billion for a bucket at the limit, and falls exponentially with size.
    """
    sample_factor = max(limit // _PROBED_PER_BUCKET, 1)
    sampled = members.filter(
        xxhash64("fingerprint") <= 2**64 // sample_factor - 2**63 - 1
    )
    return (
        sampled.groupBy(_BUCKET_KEY)
        .count()
        .filter(col("count") * sample_factor > limit / 2)
        .drop("count")
    )


def _refine_masks(free: Column, max_distance: int) -> Column:
    """Split a bucket's varying bits into ``max_distance + 1`` blocks, so close pairs match on one."""
    all_bits = lit((1 << np.arange(_BITS)).tolist()).cast("array<bigint>")
    free_bits = F.filter(all_bits, lambda bit: bit.bitwiseAND(free) != 0)

    def build_mask(bits: Column, block: Column) -> Column:
        block_bits = F.filter(
            bits, lambda _, index: index % (max_distance + 1) == block
        )
        return aggregate(
            block_bits, bitwise_not(free), lambda acc, bit: acc.bitwiseOR(bit)
        )

    blocks = sequence(lit(0), lit(max_distance))
    return let(
        free_bits, lambda bits: transform(blocks, lambda block: build_mask(bits, block))
    )


def _spanning_forest(buckets: pa.ListArray, max_distance: int) -> list[np.ndarray]:
    """Return spanning forest edges by comparing all pairs in each bucket, vectorized over buckets."""
    fingerprints = buckets.flatten().to_numpy()
    sizes = buckets.value_lengths().to_numpy()
    bucket_ends = np.repeat(np.cumsum(sizes), sizes)
    indices = np.arange(len(fingerprints))
    roots, left = indices.copy(), indices
    for step in range(1, sizes.max(initial=0)):
        left = left[left + step < bucket_ends[left]]
        differing_bits = (fingerprints[left] ^ fingerprints[left + step]).view(
            np.uint64
        )
        matches = left[np.bitwise_count(differing_bits) <= max_distance]
        while (matches := matches[roots[matches] != roots[matches + step]]).size:
            left_roots = roots[matches]
            right_roots = roots[matches + step]
            roots[np.maximum(left_roots, right_roots)] = np.minimum(
                left_roots, right_roots
            )
            while not np.array_equal(next_roots := roots[roots], roots):
                roots = next_roots
    has_parent = roots != indices
    return [fingerprints[has_parent], fingerprints[roots[has_parent]]]
