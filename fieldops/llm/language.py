"""Language identification by multinomial naive Bayes over hashed character n-grams."""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from fieldops.llm import arrays
from fieldops.llm.columns import with_struct_fields
from fieldops.llm.workers import (
    make_batch_udf,
    map_batches,
    iter_slices,
    to_struct_array,
    valid_text,
)

UNDETERMINED = "und"

# Maximum number of model entries, which caps the broadcast size at 128 MiB.
MAX_MODEL_CELLS = 1 << 25


@dataclass(frozen=True)
class LanguageModel:
    """``log_probs[i, bucket]`` is the log-probability of a hashed n-gram in ``languages[i]``."""

    languages: list[str]
    log_priors: np.ndarray
    log_probs: np.ndarray
    longest_ngram: int
    hash_bits: int

    def predict(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the most likely language and its posterior probability for each text."""
        if not self.languages:
            return np.full(len(texts), UNDETERMINED), np.zeros(len(texts))
        partial_counts = (
            arrays.SparseRows.counting(rows, buckets, len(texts), self.hash_bits)
            for rows, buckets in _ngrams(texts, self.longest_ngram, self.hash_bits)
        )
        counts = reduce(arrays.SparseRows.plus, partial_counts)
        log_likelihood = np.stack(
            [counts.dot(weights) for weights in self.log_probs], axis=1
        )
        log_joint = log_likelihood + self.log_priors
        posterior = 1 / np.exp(log_joint - log_joint.max(axis=1, keepdims=True)).sum(
            axis=1
        )
        has_letter = np.diff(counts.bounds) > 0
        predictions = np.array(self.languages, object)[log_joint.argmax(axis=1)]
        return np.where(has_letter, predictions, UNDETERMINED), np.where(
            has_letter, posterior, 0.0
        )


def train_language_model(
    examples: DataFrame,
    longest_ngram: int = 4,
    hash_bits: int = 17,
    smoothing: float = 0.05,
) -> LanguageModel:
    """Train the model on n-gram counts from the full ``text`` of rows with a non-null ``lang``.

    Counts are pre-aggregated per task, so a dominant language does not create a hot key. Rows are
    not deduplicated. A model trained on no examples has no languages.
    """
    examples = examples.filter(col("lang").isNotNull()).select(
        "lang", valid_text().alias("text")
    )
    num_buckets = 1 << hash_bits
    doc_counts = dict(
        sorted(
            examples.groupBy("lang").count().take(MAX_MODEL_CELLS // num_buckets + 1)
        )
    )
    if len(doc_counts) * num_buckets > MAX_MODEL_CELLS:
        raise ValueError(
            f"Too many languages for {hash_bits} hash bits; clean lang or use fewer."
        )
    language_indices = {language: idx for idx, language in enumerate(doc_counts)}

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        totals = defaultdict(lambda: np.zeros(num_buckets, np.int64))
        for batch in batches:
            for language in batch["lang"].unique():
                texts = batch["text"].filter(pc.equal(batch["lang"], language))
                for rows in iter_slices(texts):
                    for _, buckets in _ngrams(
                        texts[rows].to_pylist(), longest_ngram, hash_bits
                    ):
                        totals[language.as_py()] += np.bincount(
                            buckets.ravel(), minlength=num_buckets
                        )
        for language, bucket_counts in totals.items():
            nonzero = np.flatnonzero(bucket_counts)
            yield [
                language_indices[language] * num_buckets + nonzero,
                bucket_counts[nonzero],
            ]

    partial_counts_df = map_batches(examples, count_ngrams, "cell int, count bigint")
    cells = (
        partial_counts_df.groupBy("cell")
        .agg(F.sum("count").cast("float").alias("count"))
        .toArrow()
    )
    counts = np.full((len(doc_counts), num_buckets), smoothing, np.float32)
    counts.flat[cells["cell"].to_numpy()] += cells["count"].to_numpy()
    log_probs = np.log(counts / counts.sum(axis=1, keepdims=True))
    log_priors = np.log(
        np.array(list(doc_counts.values())) / max(1, sum(doc_counts.values()))
    )
    return LanguageModel(
        list(doc_counts), log_priors, log_probs, longest_ngram, hash_bits
    )


def identify_language(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and its probability ``score``, using the full text as the only input.

    Null texts and texts with no letters get ``und`` and a score of 0, as do all texts if the model
    has no languages. Ties go to the language that sorts first. No shuffle is required.
    """
    spark = documents.sparkSession
    broadcast_model = spark.sparkContext.broadcast(model)

    def predict(texts: pa.Array) -> pa.Array:
        languages, scores = broadcast_model.value.predict(texts.to_pylist())
        return to_struct_array(lang_pred=languages, score=scores)

    predict_udf = make_batch_udf(spark, predict, "lang_pred string, score double")
    return with_struct_fields(documents, predict_udf(valid_text()))


def _ngrams(
    texts: list[str], max_length: int, hash_bits: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the text indices and hash buckets of the n-grams in each window.

    Each index identifies the text an n-gram starts in, and the buckets have one row per n-gram
    length. Texts are lowercased, and characters other than letters and combining marks are treated
    as spaces. N-grams start at a letter or immediately before one.
    """
    code_points, offsets = arrays.to_code_points(
        [text.lower() for text in texts], padding=max_length
    )
    for window in arrays.iter_windows(len(code_points), overlap=max_length):
        char_classes = arrays.character_kinds().take(code_points[window])
        is_letter = char_classes >= arrays.LOWER
        starts = np.flatnonzero((is_letter[:-1] | is_letter[1:])[: arrays.WINDOW])
        normalized = np.where(
            char_classes >= arrays.MARK, code_points[window], ord(" ")
        )
        hashes_by_length = arrays.ngram_hashes(normalized, max_length)
        buckets = np.stack(
            [
                arrays.hashes_to_buckets(hashes.take(starts), hash_bits)
                for hashes in hashes_by_length
            ]
        )
        yield arrays.offsets_to_row_indices(
            np.searchsorted(starts, offsets - window.start)
        ), buckets
