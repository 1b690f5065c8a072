import math
import random
import zlib

import numpy as np
import pytest

from fieldops.llm import quality
from fieldops.llm.queries import document_quality
from fieldops.sources.literals import literal_frame
from tests.llm.support import (
    assert_clashing_columns_intact,
    documents,
    run_with_window_size,
    edge_case_rows,
    measure_peak_bytes,
    generate_prose,
    with_clashing_columns,
)
from tests.support import read_records


def generate_junk_text(seed: int) -> str:
    """Generate deliberately corrupted text: all caps with exclamation marks, or one repeated word."""
    words = generate_prose(seed, 60).split()
    return "!! ".join(words).upper() if seed % 2 else f"{words[0]}{seed} " * 60


TEXTS = [
    (n, generate_prose(n, 60) if n % 3 else generate_junk_text(n)) for n in range(120)
]
LABELS = [(n, int(n % 3 > 0)) for n in range(120)]


def labels(spark, rows):
    return literal_frame(spark, rows, "doc_id bigint, quality int")


@pytest.fixture(scope="module")
def model(spark):
    edge_case_labels = [
        (None, 0),
        (1, None),
        (2, 7),
        (4, 1),
        (999, 0),
        (500, 1),
        (501, 0),
        (501, 1),
    ]
    docs_df = documents(
        spark, [*TEXTS, TEXTS[0], (500, None), (501, ""), (None, "no id")]
    )
    labels_df = with_clashing_columns(labels(spark, LABELS + edge_case_labels), "text")
    return quality.train_quality_model(
        with_clashing_columns(docs_df, "label", "quality"), labels_df
    )


def test_ftrl_matches_published_per_coordinate_update_rule():
    ftrl = quality.Ftrl(rate=0.3, damping=1.0, l1=0.2, l2=0.1)
    rng = random.Random(1)
    state = np.zeros((2, 6))
    z = [0.0] * 6
    n = [0.0] * 6

    def reference_weight(i: int) -> float:
        thresholded = 0 if abs(z[i]) <= 0.2 else z[i] - math.copysign(0.2, z[i])
        return -thresholded / ((1.0 + math.sqrt(n[i])) / 0.3 + 0.1)

    for _ in range(200):
        x = {i: rng.random() for i in rng.sample(range(6), 3)}
        ftrl.learn(state, np.array(list(x)), np.array(list(x.values())), 0 in x)
        error = 1 / (1 + math.exp(-sum(reference_weight(i) * x[i] for i in x))) - (
            0 in x
        )
        for i, g in ((i, error * x[i]) for i in x):
            z[i] += g - (
                math.sqrt(n[i] + g * g) - math.sqrt(n[i])
            ) / 0.3 * reference_weight(i)
            n[i] += g * g
    assert ftrl.weights(state) == pytest.approx([reference_weight(i) for i in range(6)])


def test_filter_drops_unseen_low_quality_text_and_preserves_schema(spark, model):
    rows = [
        (n, generate_prose(n, 80) if n % 3 else generate_junk_text(n))
        for n in range(1000, 1030)
    ]
    input_df = with_clashing_columns(documents(spark, rows), "score", "predicted")

    filtered_df = quality.filter_by_quality_score(input_df, model)

    assert filtered_df.dtypes == input_df.dtypes
    assert sorted(row.doc_id for row in filtered_df.collect()) == [
        n for n, _ in rows if n % 3
    ]


def test_edge_case_batch_scores_match_individual_scores(spark, model):
    input_df = with_clashing_columns(documents(spark, edge_case_rows()), "score")
    rows = quality.score_quality(input_df, model).collect()

    assert len(rows) == len(edge_case_rows())
    assert_clashing_columns_intact(rows)
    for row in rows:
        assert (
            0 < row.score == pytest.approx(model.score([row.text or ""])[0], rel=1e-12)
        )
        assert row.predicted == (row.score >= 0.3)


def test_long_text_is_not_truncated(model):
    assert (
        model.score([generate_prose(1, 20_000) + " " + generate_junk_text(7) * 5000])[0]
        < 0.3
    )


def test_windowing_bounds_memory_without_changing_scores(model):
    texts = [
        "",
        "One",
        generate_junk_text(1),
        generate_junk_text(2),
        " ",
        generate_prose(3, 40),
    ]
    long_text = generate_prose(4, 10_000) * 200
    expected = model.score(texts).tolist()
    for window_size in range(1, 12):
        assert (
            run_with_window_size(window_size, lambda: model.score(texts)).tolist()
            == expected
        )
    assert measure_peak_bytes(lambda: model.score([long_text])) < 20 * len(long_text)


def test_sharded_training_is_independent_of_partitioning(spark, monkeypatch):
    monkeypatch.setattr(quality, "SHARD_BYTES", 15_000)
    model_a, model_b = (
        quality.train_quality_model(
            documents(spark, rows, partitions), labels(spark, LABELS)
        )
        for rows, partitions in ((TEXTS, 1), (TEXTS[::-1], 5))
    )
    assert np.allclose(model_a.weights, model_b.weights, atol=1e-6)
    assert (
        model_a.score([generate_junk_text(1001)])[0]
        < 0.3
        < model_a.score([generate_prose(1001, 60)])[0]
    )


def test_training_excludes_held_out_labels(spark, tmp_path):
    held_out = [(n, label) for n, label in LABELS if zlib.crc32(b"%d" % n) % 5 == 0]
    documents(spark, TEXTS).write.parquet(str(tmp_path / "documents.parquet"))
    labels(spark, held_out).write.parquet(str(tmp_path / "labels.parquet"))
    assert {row.score for row in document_quality(spark, str(tmp_path)).collect()} == {
        0.5
    }


def test_empty_input_returns_no_scores(spark):
    model = quality.train_quality_model(documents(spark, []), labels(spark, []))
    assert quality.score_quality(documents(spark, []), model).collect() == []


def test_held_out_predictions_match_labels(spark, sample):
    expected = {row["doc_id"]: row["quality"] for row in read_records(sample, "labels")}
    rows = document_quality(spark, sample).filter("held_out").collect()
    for label in (0, 1):
        predictions = [
            row.predicted for row in rows if expected.get(row.doc_id) == label
        ]
        assert predictions.count(label) >= 0.9 * len(predictions) > 0
