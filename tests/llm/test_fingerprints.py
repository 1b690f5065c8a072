import random
import re

import pytest
from xxhash import xxh64_intdigest

from fieldops.llm import fingerprints
from fieldops.sources.literals import literal_frame
from tests.llm.support import (
    assert_clashing_columns_intact,
    documents,
    edge_case_rows,
    with_clashing_columns,
)


def make_paragraphs(numbers) -> str:
    return "\n".join(f"Paragraph {number}." for number in numbers)


def hash_paragraphs(text: str | None) -> set[int]:
    lines = {line.strip(" \t\r\f\v") for line in (text or "").split("\n")} - {""}
    return {
        (xxh64_intdigest(line.encode(), 42) + 2**63) % 2**64 - 2**63 for line in lines
    }


def assert_matches_set_difference(actual, old: str | None, new: str | None) -> None:
    old = hash_paragraphs(old)
    new = hash_paragraphs(new)
    assert actual.decoded
    assert (actual.removed, actual.added) == (sorted(old - new), sorted(new - old))
    assert actual.likeness == pytest.approx(
        len(old & new) / len(old | new) if old | new else 1
    )


def make_text_pairs_df(spark, pairs):
    return literal_frame(spark, pairs, "text string, new_text string")


def test_peeling_decoder_recovers_exact_paragraph_diff(spark):
    rng = random.Random(2)
    random_texts = [
        make_paragraphs(rng.choices(range(200), k=rng.randint(0, 150)))
        for _ in range(120)
    ]
    texts = [text for _, text in edge_case_rows()] + random_texts
    pairs = [
        *zip(texts, texts[1:], strict=False),
        (make_paragraphs(range(20_000)), None),
    ]
    input_df = with_clashing_columns(make_text_pairs_df(spark, pairs), "likeness")

    rows = fingerprints.compare_versions(input_df).collect()

    assert len(rows) == len(pairs)
    assert_clashing_columns_intact(rows)
    for row in rows:
        assert_matches_set_difference(row, row.text, row.new_text)
    assert {16, 64, 16_384} <= {row.width for row in rows}


def test_stored_fingerprints_recover_small_diff_between_long_texts(spark):
    old = make_paragraphs(range(5000))
    new = make_paragraphs(range(3, 5004))
    unrelated = make_paragraphs(range(9000, 9500))
    fingerprints_df = make_text_pairs_df(
        spark, [(old, new), (old, unrelated), (None, "")]
    ).select(
        fingerprints.fingerprint("text").alias("old"),
        fingerprints.fingerprint("new_text").alias("new"),
        fingerprints.fingerprint("text", width=32).alias("wider"),
    )
    similar, disjoint, empty = fingerprints_df.collect()
    pairs = [
        similar[:2],
        disjoint[:2],
        empty[:2],
        (similar.old, similar.wider),
        (similar.old, None),
        (None, None),
    ]
    diff_col = fingerprints.fingerprint_difference("text", "new_text")

    rows = make_text_pairs_df(spark, pairs).select(diff_col).collect()

    similar_diff, disjoint_diff, empty_diff, *invalid_diffs = (diff for (diff,) in rows)
    assert len(similar.old) < 2000
    assert_matches_set_difference(similar_diff, old, new)
    assert_matches_set_difference(empty_diff, None, "")
    assert {tuple(diff) for diff in (disjoint_diff, *invalid_diffs)} == {
        (False, None, None, None)
    }


def test_fingerprints_are_equal_iff_paragraph_sets_are_equal(spark):
    input_df = documents(
        spark, [*edge_case_rows(), (20, "a\nb"), (21, " b\r\n\na\nb"), (22, "a b")]
    )
    rows = fingerprints.fingerprint_documents(
        with_clashing_columns(input_df, "fingerprint")
    ).collect()
    pairs = {(frozenset(hash_paragraphs(row.text)), row.fingerprint) for row in rows}
    assert (
        len(pairs) == len(dict(pairs)) == len({fingerprint for _, fingerprint in pairs})
    )


def test_query_plan_has_no_python_udf_or_shuffle(spark, capsys):
    input_df = spark.range(9).selectExpr(
        "string(id) AS text", "string(-id) AS new_text"
    )
    fingerprints.fingerprint_documents(
        fingerprints.compare_versions(input_df)
    ).explain()
    assert not re.search("Python|Pandas|Arrow|Exchange", capsys.readouterr().out)


def test_empty_input_returns_no_diffs(spark):
    assert fingerprints.compare_versions(make_text_pairs_df(spark, [])).collect() == []
