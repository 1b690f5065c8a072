import math
import re
import zlib
from collections import Counter

import pytest

from fieldops.llm.language import identify_language, train_language_model
from fieldops.llm.queries import document_languages
from fieldops.sources.literals import literal_frame
from tests.llm.support import (
    assert_clashing_columns_intact,
    documents,
    run_with_window_size,
    edge_case_rows,
    measure_peak_bytes,
    with_clashing_columns,
)
from tests.support import read_records

EXAMPLES = [
    ("en", "The cat sat on the mat with the hat."),
    ("en", "Then there were three of them."),
    ("de", "Die Katze schläft auf der Matte."),
    ("de", None),
    (None, "Sans langue."),
]


def train_on_examples(spark, examples, **train_kwargs):
    train_df = literal_frame(spark, examples, "lang string, text string")
    return train_language_model(
        with_clashing_columns(train_df.coalesce(2)), **train_kwargs
    )


def count_ngrams(text: str | None) -> Counter:
    letters = re.sub(r"[\W\d_]", " ", f" {(text or '').lower()}    ")
    starts = [i for i in range(len(letters) - 4) if letters[i : i + 2] != "  "]
    return Counter(letters[i : i + n] for i in starts for n in (1, 2, 3, 4))


@pytest.mark.parametrize("text", ["matte", "T-t 42", "a"])
def test_posteriors_match_naive_bayes_over_unhashed_ngrams(spark, text):
    likelihoods = {}
    for language in ("de", "en"):
        counts = sum(
            (count_ngrams(example) for lang, example in EXAMPLES if lang == language),
            Counter(),
        )
        total = counts.total() + 0.05 * 2**20
        likelihoods[language] = math.prod(
            (counts[ngram] + 0.05) / total for ngram in count_ngrams(text).elements()
        )

    (language,), (score,) = train_on_examples(spark, EXAMPLES, hash_bits=20).predict(
        [text]
    )

    assert language == max(likelihoods, key=likelihoods.get)
    assert score == pytest.approx(
        likelihoods[language] / sum(likelihoods.values()), rel=1e-3
    )


def test_edge_case_rows_get_a_language_or_undetermined(spark):
    input_df = documents(spark, [*edge_case_rows(), (20, "12 + 34 = 46 🙂")])
    model = train_on_examples(spark, EXAMPLES)
    rows = identify_language(with_clashing_columns(input_df, "score"), model).collect()

    assert len(rows) == input_df.count()
    assert_clashing_columns_intact(rows)
    for row in rows:
        if any(map(str.isalpha, row.text or "")):
            assert row.lang_pred in ("de", "en") and 0.5 <= row.score <= 1
        else:
            assert (row.lang_pred, row.score) == ("und", 0)


def test_long_text_is_not_truncated(spark):
    text = "the cat " * 50_000 + "die Katze schläft " * 100_000
    assert train_on_examples(spark, EXAMPLES).predict([text])[0] == ["de"]


def test_windowing_bounds_memory_without_changing_predictions(spark):
    model = train_on_examples(spark, EXAMPLES)
    long_text = "die Katze schläft " * 400_000
    texts = ["", "a", "T-t 42", "     ", "matte", "te ma", "12"]
    expected = list(map(list, model.predict(texts)))
    for window_size in range(1, 12):
        assert (
            list(
                map(
                    list,
                    run_with_window_size(window_size, lambda: model.predict(texts)),
                )
            )
            == expected
        )
    assert measure_peak_bytes(lambda: model.predict([long_text])) < 20 * len(long_text)


def test_ties_are_broken_alphabetically(spark):
    languages, scores = train_on_examples(
        spark, [("yy", "same"), ("xx", "same")]
    ).predict(["same"])
    assert (languages[0], scores[0]) == ("xx", 0.5)


def test_empty_training_set_predicts_undetermined(spark):
    model = train_on_examples(spark, [])
    assert (
        identify_language(documents(spark, [(1, "word")]), model).first().lang_pred
        == "und"
    )
    assert identify_language(documents(spark, []), model).collect() == []


def test_rejects_model_too_large_to_broadcast(spark):
    with pytest.raises(ValueError, match="Too many languages"):
        train_on_examples(spark, [(f"l{n}", "x") for n in range(300)])


def test_identifies_language_of_held_out_documents(spark, sample):
    expected = {row["doc_id"]: row["lang"] for row in read_records(sample, "documents")}
    held_out = [
        row for row in document_languages(spark, sample).collect() if row.held_out
    ]

    assert {row.doc_id for row in held_out} == {
        n for n in expected if zlib.crc32(b"%d" % n) % 5 == 0
    }
    assert sum(row.lang_pred == expected[row.doc_id] for row in held_out) >= 0.98 * len(
        held_out
    )


def test_training_excludes_held_out_documents(spark, tmp_path):
    rows = [
        (n, "word", "en" if zlib.crc32(b"%d" % n) % 5 else "hidden") for n in range(20)
    ]
    rows += [row for row in rows if row[2] == "hidden"] * 50 + [
        (None, "word", "hidden")
    ] * 50
    docs_df = literal_frame(spark, rows, "doc_id bigint, text string, lang string")
    docs_df.coalesce(1).write.parquet(str(tmp_path / "documents.parquet"))
    assert {
        row.lang_pred for row in document_languages(spark, str(tmp_path)).collect()
    } == {"en"}
