import random

import pytest
from hypothesis import given
from hypothesis import strategies as st

from fieldops.llm import decontamination
from fieldops.llm.decontamination import (
    BenchmarkIndex,
    drop_contaminated,
    find_contamination,
    myers_distance,
)
from fieldops.llm.queries import benchmark_contamination
from fieldops.sources import scratch
from fieldops.sources.literals import literal_frame
from tests.llm.support import (
    assert_clashing_columns_intact,
    documents,
    edge_case_rows,
    generate_prose,
    with_clashing_columns,
)
from tests.support import assert_same_rows, read_records

# Synthetic benchmark items for these tests.
ITEM = " ".join(f"word{n}" for n in range(20))
UNSPACED_ITEM = "世界上最高的山峰叫什么名字"


def benchmark(spark, rows):
    return literal_frame(spark, rows, "item_id bigint, text string")


def reference_edit_distance(pattern, text) -> int:
    row = [0] * (len(text) + 1)
    for i, pattern_token in enumerate(pattern, 1):
        prev_row, row = row, [i]
        for j, text_token in enumerate(text):
            row.append(
                min(
                    prev_row[j] + (pattern_token != text_token),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return min(row)


@given(st.text("abc", min_size=1, max_size=80), st.text("abc", max_size=120))
def test_myers_distance_matches_dynamic_programming_reference(pattern, text):
    assert myers_distance(pattern, text) == reference_edit_distance(pattern, text)


@pytest.mark.parametrize("error_rate", [0, 0.2, 0.5])
def test_index_search_matches_brute_force(error_rate):
    rng = random.Random(3)
    items = [rng.choices("abcd", k=rng.randint(3, 12)) for _ in range(25)]
    texts = [rng.choices("abcd", k=rng.randint(0, 40)) for _ in range(60)]
    index = BenchmarkIndex(
        list(enumerate(map(" ".join, items))), error_rate, min_words=1
    )

    for text, matches in zip(
        texts, index.search(list(map(" ".join, texts))), strict=True
    ):
        distances = [
            (n, reference_edit_distance(item, text)) for n, item in enumerate(items)
        ]
        assert sorted(matches) == [
            (n, d) for n, d in distances if d <= error_rate * len(items[n])
        ]


def test_shared_prompt_does_not_make_every_item_a_candidate(monkeypatch):
    prompt = generate_prose("prompt", 10)
    compared_patterns = set()
    items = [(n, f"{prompt} {generate_prose(n, 25)}") for n in range(2000)]
    quiz = " ".join(f"{prompt} {generate_prose(f'own {n}', 20)}" for n in range(150))

    def distance_spy(pattern, text):
        compared_patterns.add(tuple(pattern))
        return myers_distance(pattern, text)

    monkeypatch.setattr(decontamination, "myers_distance", distance_spy)
    matches = BenchmarkIndex(items, 0.2, min_words=8).search(
        [quiz, prompt, f"{quiz} {items[7][1]}"]
    )

    assert matches == [[], [], [(7, 0)]]
    assert len(compared_patterns) < 5


@pytest.mark.parametrize("block_chars", [decontamination.BLOCK_CHARS, 150])
def test_edited_items_match_only_within_max_edit_distance(
    spark, monkeypatch, block_chars
):
    monkeypatch.setattr(decontamination, "BLOCK_CHARS", block_chars)
    edited = (
        ITEM.replace("word2 ", "")
        .replace("word7", "x word7")
        .replace("word11 word12", "y z")
    )
    injected_rows = [
        (101, f"{generate_prose('long', 60_000)} {ITEM}", [(None, 0), (1, 0)]),
        (102, ITEM.upper().replace(" ", "!!\n"), [(None, 0), (1, 0)]),
        (103, f"Before. {edited} after", [(None, 4), (1, 4)]),
        (104, edited.replace("word16", "w"), []),
        (105, f"请问{UNSPACED_ITEM}呢", [(5, 0)]),
        (106, ITEM[:60], []),
        (107, ITEM[60:], []),
    ]
    rows = [
        (n, text, [(4, 0)] if text == "One" else []) for n, text in edge_case_rows()
    ] + injected_rows
    items = [
        (1, ITEM),
        (1, ITEM),
        (None, ITEM),
        (2, None),
        (3, ""),
        (4, "One"),
        (5, UNSPACED_ITEM),
    ]
    input_df = with_clashing_columns(
        documents(spark, [row[:2] for row in rows]), "leaks"
    )

    actual = find_contamination(
        input_df, with_clashing_columns(benchmark(spark, items))
    ).collect()

    assert_clashing_columns_intact(actual)
    assert_same_rows(
        [(row.doc_id, list(map(tuple, row.leaks))) for row in actual],
        [(doc_id, leaks) for doc_id, _, leaks in rows],
    )


@pytest.mark.parametrize("length", range(1, decontamination.MIN_WORDS))
def test_short_item_requires_exact_word_match(length):
    item = " ".join(ITEM.split()[:length])
    index = BenchmarkIndex(
        [(1, item)], decontamination.ERROR_RATE, decontamination.MIN_WORDS
    )
    texts = [
        item,
        f"Before: {item.upper()}, after",
        item.replace("word0", "x"),
        item[:3],
        item[3:],
    ]
    assert index.search(texts) == [[(1, 0)], [(1, 0)], [], [], []]


def test_warns_on_items_without_words_and_drops_short_item_matches(spark):
    short_item = " ".join(ITEM.split()[:5])
    input_df = documents(spark, [(1, f"See {short_item}."), (2, "clean?!"), (3, "")])
    benchmark_df = benchmark(spark, [(1, short_item), (7, None), (8, ""), (9, "?!")])
    with pytest.warns(
        UserWarning, match=r"without words match nothing: \[[789], [789], [789]\]"
    ):
        clean_df = drop_contaminated(input_df, benchmark_df)
    assert_same_rows(clean_df, [(2, "clean?!"), (3, "")])


def test_multi_block_benchmark_keeps_one_materialized_corpus_copy(
    spark, monkeypatch, tmp_path
):
    monkeypatch.setattr(decontamination, "BLOCK_CHARS", 1)
    monkeypatch.setattr(scratch, "shared_root", lambda _: str(tmp_path))
    rows = [(n, generate_prose(n, 20)) for n in range(4)]
    actual = find_contamination(
        documents(spark, rows), benchmark(spark, rows)
    ).collect()
    assert {row.doc_id: row.leaks for row in actual} == {n: [(n, 0)] for n, _ in rows}
    assert len(list(tmp_path.glob("*/rows"))) == 1


def test_drops_only_contaminated_row_when_ids_are_duplicated(spark):
    input_df = with_clashing_columns(
        documents(spark, [(1, ITEM), (1, "clean"), (2, None)]), "leaks"
    )
    clean_df = drop_contaminated(input_df, benchmark(spark, [(1, ITEM)]))
    assert clean_df.dtypes == input_df.dtypes
    assert_same_rows(clean_df.select("doc_id", "text"), [(1, "clean"), (2, None)])


def test_empty_tables_have_no_leaks(spark):
    assert (
        find_contamination(documents(spark, [(1, ITEM)]), benchmark(spark, []))
        .first()
        .leaks
        == []
    )
    assert (
        find_contamination(
            documents(spark, []), benchmark(spark, [(1, ITEM)])
        ).collect()
        == []
    )


def test_flags_exact_matches_in_sample_with_few_false_positives(spark, sample):
    items = [row["text"].casefold() for row in read_records(sample, "benchmark")]
    texts = {
        row["doc_id"]: row["text"].casefold()
        for row in read_records(sample, "documents")
    }
    expected_ids = {
        doc_id for doc_id, text in texts.items() if any(item in text for item in items)
    }

    rows = benchmark_contamination(spark, sample).collect()

    flagged_ids = {row.doc_id for row in rows if row.contaminated}
    assert len(rows) == len(texts)
    assert (
        expected_ids
        and expected_ids <= flagged_ids
        and len(flagged_ids) <= 1.2 * len(expected_ids)
    )
