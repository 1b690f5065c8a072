import random
import re

import pytest
from hypothesis import given
from hypothesis import strategies as st

from fieldops.llm import substrings
from fieldops.llm.queries import deduplicated_texts
from fieldops.llm.substrings import find_chunk_spans, remove_repeated_passages
from tests.llm.support import (
    assert_clashing_columns_intact,
    documents,
    edge_case_rows,
    generate_prose,
    with_clashing_columns,
)
from tests.support import assert_same_rows, read_records, session_settings


def get_chunks(text: str) -> set[bytes]:
    content = text.encode()
    return {content[start:stop] for start, stop in find_chunk_spans(content)[:2].T}


def around(seed: int, passage: str) -> str:
    """Wrap a passage in seed-specific text so its context differs between documents."""
    return f"{generate_prose(seed, 20)} <{seed}> {passage}[{seed}] {generate_prose(-seed, 20)}"


@given(
    st.lists(st.text("abé", min_size=1, max_size=9), max_size=80), st.integers(2, 20)
)
def test_chunk_spans_match_reference_rolling_hash(words, window):
    content = " ".join(words).encode()
    hashes, rolling_hash = [], 0
    for byte in content:
        rolling_hash = ((rolling_hash << 1) + int(substrings._GEAR_TABLE[byte])) % 2**16
        hashes.append(rolling_hash)
    offsets = [word.start() for word in re.finditer(rb"\S+", content)] + [len(content)]
    windows = (range(start, start + window) for start in range(len(words) - window + 1))
    boundaries = {0} | {
        min(indices, key=lambda i: hashes[offsets[i]]) for indices in windows
    }
    max_start = len(words) - window // 2
    starts = sorted(
        {min(boundary, max_start) for boundary in boundaries if max_start >= 0}
    )
    expected = [
        [offsets[start], offsets[max(next_start, start + window // 2)]]
        for start, next_start in zip(starts, [*starts[1:], len(words)], strict=False)
    ]
    assert find_chunk_spans(content, window)[:2].T.tolist() == expected


@given(st.text("ab "), st.lists(st.text("abc", min_size=1), min_size=1), st.text("ab "))
def test_forty_word_passage_has_a_context_independent_chunk(prefix, words, suffix):
    passage = " ".join((words * 40)[:40]) + " "
    assert get_chunks(
        f"{prefix} {passage}x{suffix} {generate_prose(0, 8)}"
    ) & get_chunks(around(1, passage))


def test_insertion_changes_only_adjacent_chunks():
    text = generate_prose("shifted", 2000)
    assert (
        len(get_chunks(text) - get_chunks(f"{text[:5000]}inserted{text[5000:]}")) <= 3
    )


def test_removes_only_long_passages_and_keeps_first_occurrence(spark, as_if_large):
    hot_passage = generate_prose("hot", 50) + " "
    short_passage = generate_prose("brief", 49) + " "
    rows = [
        (n, around(n, hot_passage), around(n, hot_passage * (n == 100)))
        for n in range(100, 200)
    ]
    rows += [
        (n, around(n, short_passage), around(n, short_passage)) for n in range(200, 210)
    ]
    for n in range(300, 500):
        passage = generate_prose(f"pair {n // 2}", 51) + "\n"
        rows.append((n, around(n, passage), around(n, passage * (n % 2 == 0))))

    actual = remove_repeated_passages(
        documents(spark, [row[:2] for row in reversed(rows)])
    ).collect()

    assert_same_rows(
        [row[:2] for row in actual], [(n, expected) for n, _, expected in rows]
    )
    duplicate = next(row for row in actual if row.doc_id == 101)
    ((start, stop),) = duplicate.removed_spans
    assert around(101, hot_passage)[start:stop] == hot_passage
    assert (duplicate.removed_chars, duplicate.source_ids) == (len(hot_passage), [100])


def test_removes_passages_regardless_of_word_length_repetition_or_wrapping(spark):
    rng, rows = random.Random(5), []
    for n in range(100, 500, 2):
        words = [
            rng.choices("abcdefghijklmnop", k=50),
            [rng.randbytes(30).hex() for _ in range(50)],
            [f"la{n}", "di"] * 25,
            [f"{n}"] * 50,
        ][n // 2 % 4]
        original = " ".join(words) + " "
        wrapped = "".join(w + rng.choice(" \n\t") for w in words)
        rows.append((n, around(n, original), around(n, original)))
        rows.append((n + 1, around(n + 1, wrapped), around(n + 1, "")))

    actual = remove_repeated_passages(
        documents(spark, [row[:2] for row in rows])
    ).collect()

    assert_same_rows(
        [row[:2] for row in actual], [(n, expected) for n, _, expected in rows]
    )


def test_removes_whole_passage_despite_earlier_partial_match(spark):
    rows = []
    for n in range(100, 228, 4):
        words = generate_prose(f"passage {n}", 55).split()
        offset = n // 4 % 31
        line, passage = (
            " ".join(words[offset : offset + 25]) + " ",
            " ".join(words) + " ",
        )
        rows.append((n, around(n, line), around(n, line)))
        rows.append((n + 1, around(n + 1, passage), around(n + 1, passage)))
        rows += [
            (doc_id, around(doc_id, passage), around(doc_id, ""))
            for doc_id in (n + 2, n + 3)
        ]

    actual = remove_repeated_passages(
        documents(spark, [row[:2] for row in rows])
    ).collect()

    assert_same_rows(
        [row[:2] for row in actual], [(n, expected) for n, _, expected in rows]
    )


def test_characters_sharing_a_utf8_byte_do_not_merge_short_passages(spark):
    prefix = generate_prose("before", 45)
    suffix = generate_prose("after", 45)
    rows = [
        (n, around(n, f"{prefix} {letter} {suffix} "))
        for n, letter in enumerate("éè", 1)
    ]
    assert_same_rows(
        remove_repeated_passages(documents(spark, rows))["doc_id", "text"], rows
    )


def test_rejects_window_too_wide_for_min_words(spark):
    with pytest.raises(ValueError, match="min_words"):
        remove_repeated_passages(documents(spark, []), min_words=20)


def test_preserves_edge_case_rows_unless_text_appears_in_earlier_document(spark):
    long_text = generate_prose("long", 60_000)
    unchanged = [*edge_case_rows(), (20, f"{generate_prose('within', 80)} " * 3)]
    duplicates = [
        (21, long_text),
        (21, long_text),
        (None, long_text),
        (22, f"{long_text[-900:]} new"),
    ]
    duplicates.append((23, f"own {generate_prose('twice', 70)} words"))
    input_df = with_clashing_columns(
        documents(spark, unchanged + duplicates), "removed_chars"
    )

    rows = remove_repeated_passages(input_df).collect()

    assert_clashing_columns_intact(rows)
    deduplicated = [(21, ""), (21, ""), (None, ""), (22, "new"), (23, "own words")]
    assert_same_rows([row[:2] for row in rows], unchanged + deduplicated)


def find_repeated_word_offsets(
    texts: dict[int, str], ngram_size: int
) -> dict[int, set[int]]:
    """Map each document to the start offsets of words in n-grams seen in an earlier document."""
    seen, repeated = set(), {}
    for doc_id, text in sorted(texts.items()):
        words, starts = text.split(), [
            word.start() for word in re.finditer(r"\S+", text)
        ]
        hashes = [
            hash(tuple(words[i : i + ngram_size]))
            for i in range(len(words) - ngram_size + 1)
        ]
        match_indices = (i for i, ngram_hash in enumerate(hashes) if ngram_hash in seen)
        repeated[doc_id] = {
            start for i in match_indices for start in starts[i : i + ngram_size]
        }
        seen.update(hashes)
    return repeated


@pytest.mark.parametrize("batch_rows", ["3", "10000"])
def test_removes_all_long_repeats_from_overlapping_excerpts(
    spark, as_if_large, batch_rows
):
    rng, texts = random.Random(7), {}
    for n in range(1, 1500):
        words = generate_prose(f"source {n % 60}", 120).split()
        start = rng.randrange(60)
        texts[n] = around(n, " ".join(words[start : start + rng.randint(15, 60)]) + " ")
    long_repeats = find_repeated_word_offsets(texts, 50)
    all_repeats = find_repeated_word_offsets(texts, 8)

    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": batch_rows}
    ):
        rows = remove_repeated_passages(documents(spark, list(texts.items()))).collect()

    assert len(rows) == len(texts) and any(long_repeats.values())
    for row in rows:
        starts = {word.start() for word in re.finditer(r"\S+", texts[row.doc_id])}
        removed = starts & {i for span in row.removed_spans for i in range(*span)}
        assert long_repeats[row.doc_id] <= removed <= all_repeats[row.doc_id]


def test_removes_long_repeats_from_sample_and_preserves_other_documents(spark, sample):
    texts = {row["doc_id"]: row["text"] for row in read_records(sample, "documents")}
    long_repeats = find_repeated_word_offsets(texts, 50)
    short_repeats = find_repeated_word_offsets(texts, 25)

    rows = deduplicated_texts(spark, sample).collect()

    assert len(rows) == len(texts) and any(long_repeats.values())
    assert not any(
        find_repeated_word_offsets({row.doc_id: row.text for row in rows}, 50).values()
    )
    for row in rows:
        removed = {i for span in row.removed_spans for i in range(*span)}
        assert long_repeats[row.doc_id] <= removed
        assert short_repeats[row.doc_id] or not removed
        assert row.text == "".join(
            c for i, c in enumerate(texts[row.doc_id]) if i not in removed
        )


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(documents(spark, [])).collect() == []
