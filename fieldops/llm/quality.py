"""A quality classifier: logistic regression on hashed word n-grams, trained by FTRL-Proximal.

The update rule follows McMahan et al. (2013). Shards are trained in parallel from a shared state,
and their updates are averaged (iterative parameter mixing, McDonald et al., 2010).
"""

from dataclasses import dataclass, replace
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    lit,
    octet_length,
    pmod,
    struct,
    xxhash64,
)

from fieldops.llm import arrays
from fieldops.llm.columns import with_struct_fields
from fieldops.llm.workers import (
    make_batch_udf,
    map_groups,
    iter_slices,
    to_struct_array,
    valid_text,
)
from fieldops.sources.scratch import materialize, release

THRESHOLD = 0.3
SHARD_BYTES = 1 << 22

_MAX_NGRAM_SIZE = 2
_MIXING_ROUNDS = 2
_PASSES_PER_ROUND = 4
_REPEAT_SHAPE = 255
# Smoothing term added to each text's n-gram total, so a few words cannot get a short text rejected.
_DOUBT_NGRAMS = 400
# The intercept's feature value, close to a common n-gram's so that both train at a similar rate.
_CONSTANT = 0.1


@dataclass(frozen=True)
class Ftrl:
    """Follow-the-regularised-leader (FTRL) optimiser with per-feature learning rates.

    The state has two rows: adjusted gradient sums and squared gradient sums.
    """

    rate: float = 16.0
    damping: float = 1.0
    l1: float = 0.1
    l2: float = 0.001

    def weights(self, state: np.ndarray) -> np.ndarray:
        grad_sums, squared_sums = state
        thresholded = np.sign(grad_sums) * np.maximum(np.abs(grad_sums) - self.l1, 0)
        return -thresholded / (
            (self.damping + np.sqrt(squared_sums)) / self.rate + self.l2
        )

    def learn(
        self, state: np.ndarray, columns: np.ndarray, values: np.ndarray, label: float
    ):
        """Update the state in place from one example."""
        grad_sums, squared_sums = active_state = state[:, columns]
        weights = self.weights(active_state)
        gradient = (_sigmoid((weights * values).sum()) - label) * values
        new_squared_sums = squared_sums + gradient**2
        sigma = (np.sqrt(new_squared_sums) - np.sqrt(squared_sums)) / self.rate
        state[:, columns] = grad_sums + gradient - sigma * weights, new_squared_sums


@dataclass(frozen=True)
class QualityModel:
    """A logistic regression model with one weight per hash bucket, followed by the intercept."""

    weights: np.ndarray
    hash_bits: int

    def score(self, texts: list[str]) -> np.ndarray:
        margins = _features(texts, self.hash_bits).dot(self.weights)
        return _sigmoid(margins + _CONSTANT * self.weights[-1])


def train_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = 20_000,
    hash_bits: int = 18,
    optimiser: Ftrl = Ftrl(),
) -> QualityModel:
    """Train a model to predict ``labels.quality`` (0 or 1) from each labelled document's full text.

    At most ``max_examples`` labelled ids are sampled by hash. Null ids and labels are ignored,
    multiple labels for an id are averaged, and rows are deduplicated. With no examples, every
    score is 0.5. The model does not depend on how the input is partitioned.
    """
    sampled_labels = materialize(_sample_labels(documents, labels, max_examples))
    examples = materialize(_build_training_examples(documents, sampled_labels))
    total_bytes = examples.agg(F.sum(octet_length("text"))).first()[0] or 0
    num_shards = total_bytes // SHARD_BYTES + 1
    sharded = examples.withColumn("shard", pmod("draw", lit(num_shards)))
    state = np.zeros((2, (1 << hash_bits) + 1))
    for _ in range(_MIXING_ROUNDS):
        state = (
            state
            + _compute_state_delta(sharded, state, optimiser, hash_bits) / num_shards
        )
    release(sampled_labels, examples)
    return QualityModel(optimiser.weights(state).astype(np.float32), hash_bits)


def score_quality(
    documents: DataFrame, model: QualityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Add ``score`` (probability of good quality) and ``predicted`` (1 if ``score >= threshold``).

    Only the text column is used. Null or empty text is scored by the intercept alone. No shuffle
    is required.
    """
    spark = documents.sparkSession
    broadcast_model = spark.sparkContext.broadcast(model)

    def classify(texts: pa.Array) -> pa.Array:
        scores = broadcast_model.value.score(texts.to_pylist())
        return to_struct_array(
            score=scores, predicted=(scores >= threshold).astype(np.int32)
        )

    classify_udf = make_batch_udf(spark, classify, "score double, predicted int")
    return with_struct_fields(documents, classify_udf(valid_text()))


def filter_by_quality_score(
    documents: DataFrame, model: QualityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that score at least ``threshold``, with their original columns."""
    scored = score_quality(
        documents.select("text", struct("*").alias("row")), model, threshold
    )
    return scored.filter(col("predicted") == 1).select("row.*")


def _sample_labels(
    documents: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    return (
        labels.filter(col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(avg("quality").alias("label"))
        .join(documents.select("doc_id").distinct(), "doc_id")
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(max_examples)
    )


def _build_training_examples(
    documents: DataFrame, sampled_labels: DataFrame
) -> DataFrame:
    return (
        documents.select("doc_id", "text")
        .join(broadcast(sampled_labels), "doc_id")
        .select(
            xxhash64("doc_id", "text").alias("draw"),
            valid_text().alias("text"),
            "label",
        )
        .distinct()
    )


def _compute_state_delta(
    examples: DataFrame, state: np.ndarray, optimiser: Ftrl, hash_bits: int
) -> np.ndarray:
    """Train each shard starting from ``state`` and return the sum of their updates."""
    broadcast_state = examples.sparkSession.sparkContext.broadcast(state)

    def train_shard(shard: pa.Table) -> list:
        shard = shard.sort_by("draw")
        batches = [
            (
                _features(shard["text"][rows].to_pylist(), hash_bits),
                shard["label"][rows].to_numpy(),
            )
            for rows in iter_slices(shard["text"])
        ]
        local_state = broadcast_state.value.copy()
        for features, labels in batches * _PASSES_PER_ROUND:
            for row, label in enumerate(labels):
                columns, values = features.row(row)
                optimiser.learn(
                    local_state,
                    np.append(columns, -1),
                    np.append(values, _CONSTANT),
                    label,
                )
        delta = local_state - broadcast_state.value
        updated_features = np.flatnonzero(delta.any(axis=0))
        return [updated_features, *delta[:, updated_features].astype(np.float32)]

    deltas = map_groups(
        examples, "shard", train_shard, "feature bigint, sums float, squares float"
    )
    features, *totals = (
        deltas.groupBy("feature").sum("sums", "squares").toArrow().columns
    )
    broadcast_state.destroy()
    total_delta = np.zeros_like(state)
    total_delta[:, features.to_numpy()] = [column.to_numpy() for column in totals]
    return total_delta


def _features(texts: list[str], hash_bits: int) -> arrays.SparseRows:
    """Return the square roots of each text's relative n-gram frequencies (roughly unit L2 norm).

    N-grams are built from both words and word shapes, so that patterns such as all caps, symbol
    runs and repeated words generalise to words not seen in training.
    """
    words = arrays.Words.of(texts, symbols=True)
    row_indices = arrays.offsets_to_row_indices(words.bounds)
    shapes = words.first_kinds << 4 | words.last_kinds
    is_repeat = (words.hashes[1:] == words.hashes[:-1]) & (
        row_indices[1:] == row_indices[:-1]
    )
    shapes[1:][is_repeat] = _REPEAT_SHAPE

    def count_ngrams(window: slice) -> arrays.SparseRows:
        window_rows = row_indices[window]
        rows = []
        buckets = []
        for unigram_hashes in words.hashes[window], arrays.mix64(shapes[window]):
            for end_offset, hashes in enumerate(
                arrays.ngram_hashes(unigram_hashes, _MAX_NGRAM_SIZE)
            ):
                is_valid = window_rows[: len(hashes)] == window_rows[end_offset:]
                is_valid[arrays.WINDOW :] = False
                rows.append(window_rows[end_offset:][is_valid])
                buckets.append(arrays.hashes_to_buckets(hashes[is_valid], hash_bits))
        rows = np.concatenate(rows)
        buckets = np.concatenate(buckets)
        return arrays.SparseRows.counting(rows, buckets, len(texts), hash_bits)

    windows = arrays.iter_windows(len(row_indices), overlap=_MAX_NGRAM_SIZE - 1)
    counts = reduce(arrays.SparseRows.plus, map(count_ngrams, windows))
    totals = np.repeat(
        arrays.row_sums(counts.values, counts.bounds), np.diff(counts.bounds)
    )
    return replace(counts, values=np.sqrt(counts.values / (totals + _DOUBT_NGRAMS)))


def _sigmoid(margin: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -margin))
