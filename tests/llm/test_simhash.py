import random
import re
from itertools import combinations

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import array, col, lit, shiftleft, when, xxhash64
from xxhash import xxh64_intdigest

from fieldops.llm import simhash
from fieldops.llm.queries import near_duplicate_components
from fieldops.sources.literals import literal_frame
from tests.llm.support import (
    assert_clashing_columns_intact,
    documents,
    edge_case_rows,
    generate_prose,
    with_clashing_columns,
)
from tests.support import assert_same_rows, read_records


def reference_fingerprint(text: str | None) -> int:
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = [
        " ".join(words[i : i + 4]) for i in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def find_groups(nodes, edges) -> dict:
    groups = {node: {node} for node in nodes}
    for src, dst in edges:
        if groups[src] is not groups[dst]:
            groups[src] |= groups[dst]
            groups |= dict.fromkeys(groups[dst], groups[src])
    return groups


def brute_force_groups(fingerprints) -> dict:
    pairs = combinations(set(fingerprints), 2)
    return find_groups(
        fingerprints, ((a, b) for a, b in pairs if ((a ^ b) % 2**64).bit_count() <= 4)
    )


def reference_components(rows) -> list[tuple]:
    doc_fingerprints = [(doc_id, reference_fingerprint(text)) for doc_id, text in rows]
    groups = brute_force_groups([fp for _, fp in doc_fingerprints])

    def get_min_doc_id(group: set[int]) -> int | None:
        return min(
            (n for n, fp in doc_fingerprints if fp in group and n is not None),
            default=None,
        )

    return [
        (doc_id, f"{fp:016x}", get_min_doc_id(groups[fp]))
        for doc_id, fp in doc_fingerprints
    ]


def test_sample_components_match_brute_force(spark, sample):
    rows = [(row["doc_id"], row["text"]) for row in read_records(sample, "documents")]
    assert_same_rows(
        near_duplicate_components(spark, sample), reference_components(rows)
    )


def test_handles_edge_case_rows_and_skewed_duplicate_group(spark, as_if_large):
    near_duplicates = [
        (100 + n, f"{generate_prose('hot', 300)} {generate_prose(n, n % 3)}")
        for n in range(150)
    ]
    rows = (
        edge_case_rows()
        + near_duplicates
        + [(None, generate_prose("hot", 300)), (50, "oNE")]
    )
    input_df = with_clashing_columns(
        documents(spark, rows), "fingerprint", "component_id"
    )
    assert_same_rows(
        simhash.near_duplicate_groups(input_df), reference_components(rows)
    )


def test_single_shingle_hash_matches_spark_xxhash64(spark):
    assert (
        simhash.simhash(b" A\tb\n")
        == spark.range(1).select(xxhash64(lit("a b"))).first()[0]
    )


@pytest.mark.parametrize("probed", [16, 1], ids=["all counted", "some overlooked"])
def test_splitting_oversized_buckets_preserves_components(spark, monkeypatch, probed):
    monkeypatch.setattr(simhash, "MAX_BUCKET", 16)
    monkeypatch.setattr(simhash, "_PROBED_PER_BUCKET", probed)
    rng = random.Random(5)
    variable_bits = [1 << bit for bit in range(0, 63, 3)] + [-(1 << 63)]
    fingerprints = {
        0x5DEECE66D ^ sum(rng.sample(variable_bits, rng.randint(0, 11)))
        for _ in range(300)
    }
    fingerprints_df = literal_frame(
        spark, [(fp,) for fp in fingerprints], "fingerprint bigint"
    )

    groups = find_groups(
        fingerprints, simhash.link_fingerprints(fingerprints_df).distinct().collect()
    )

    assert groups == brute_force_groups(fingerprints)
    assert 1 < max(map(len, groups.values())) < len(fingerprints)


def test_splits_only_oversized_buckets(spark):
    # Every third fingerprint has all 16 masked bits set to zero, so they share one bucket.
    fingerprint_col = shiftleft(xxhash64("id"), 16) + when(
        col("id") % 3 > 0, col("id")
    ).otherwise(0)
    fingerprints_df = spark.range(15_000).select(fingerprint_col.alias("fingerprint"))
    bucketed_df = simhash._assign_buckets(
        fingerprints_df, array(lit(0xFFFF).cast("bigint"))
    )

    bucket_sizes = (
        simhash._split_oversized_buckets(bucketed_df, 4)
        .groupBy("mask", "value")
        .count()
        .collect()
    )

    assert max(row["count"] for row in bucket_sizes) <= simhash.MAX_BUCKET
    assert sum(row["count"] for row in bucket_sizes if row.mask == 0xFFFF) == 10_000
    assert sum(row["count"] for row in bucket_sizes if row.mask != 0xFFFF) == 5 * 5_000


@given(
    st.sampled_from([0, 10**5, 10**8, 10**12]), st.sets(st.integers(0, 63), max_size=4)
)
def test_block_masks_cover_hamming_distance_four_at_every_scale(
    num_fingerprints, flipped_bits
):
    masks = simhash.block_masks(num_fingerprints, 4)
    assert any(not mask & sum(1 << bit for bit in flipped_bits) for mask in masks)
    assert num_fingerprints <= 4 * 2 ** min(
        (mask % 2**64).bit_count() for mask in masks
    )


def test_deduplication_keeps_one_unmodified_row_per_group(spark):
    duplicates = [
        (30, generate_prose("long", 60_000) + " more"),
        (None, "ONE"),
        (None, generate_prose("no id", 30)),
    ]
    input_df = with_clashing_columns(
        documents(spark, edge_case_rows() + duplicates), "fingerprint"
    )

    deduplicated_df = simhash.drop_near_duplicates(input_df)

    rows = deduplicated_df.collect()
    assert deduplicated_df.dtypes == input_df.dtypes
    assert_clashing_columns_intact(rows)
    expected_ids = [1, 4, 5, 6, 7, 8, -9, 10, 10, None]
    assert_same_rows(
        [(row.doc_id,) for row in rows], [(doc_id,) for doc_id in expected_ids]
    )


def test_empty_input_returns_no_groups(spark):
    assert simhash.near_duplicate_groups(documents(spark, [])).collect() == []
