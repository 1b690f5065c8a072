"""Detect benchmark contamination in documents using approximate word-level matching.

An item that allows k edits is split into k + 1 segments, so any match must contain at least one
segment exactly. Documents are searched for exact segment matches, and the words around each hit are
verified with Myers' bit-parallel edit distance (1999). Edits are word insertions, deletions and
substitutions. Case, punctuation and whitespace are ignored.

Items often share a segment, such as a common prompt prefix. Hits are therefore paired with items
only after an n-gram count filter has pruned the items that must exceed their edit threshold.
"""

import unicodedata
import warnings
from collections import defaultdict
from collections.abc import Hashable, Iterable, Iterator, Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_union, size, sort_array, struct

from fieldops.llm import arrays
from fieldops.llm.workers import make_batch_udf, valid_text
from fieldops.sources.scratch import materialize, release

ERROR_RATE = 0.2
MIN_WORDS = 8

# Characters of benchmark text indexed and broadcast per pass. Larger benchmarks take more passes.
BLOCK_CHARS = 1 << 24

_ITEMS_PER_BATCH = 1024
_FILTER_BITS = 22
_COUNTED_NGRAMS = 2
_LEAKS = "array<struct<item_id: bigint, edits: int>>"


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    error_rate: float = ERROR_RATE,
    min_words: int = MIN_WORDS,
) -> DataFrame:
    """Add a ``leaks`` column with each matching ``item_id`` and its minimum number of ``edits``.

    An item of n words matches if it is within ``floor(error_rate * n)`` edits of a span of the
    document. Items shorter than ``min_words`` words must match exactly, since a fuzzy match could
    occur by chance. Items with no words, including null items, never match and are listed in a
    warning. Items are deduplicated. Null or empty documents have no leaks. The corpus is not
    shuffled.
    """
    if not 0 <= error_rate < 1 or min_words < 1:
        raise ValueError(
            "error_rate must be from 0 to below 1, and min_words at least 1."
        )
    documents = documents.withColumn("leaks", array().cast(_LEAKS))
    broadcast_index, materialized_dfs = None, []
    for items in _iter_benchmark_blocks(benchmark):
        if broadcast_index:
            documents = materialize(documents)
            broadcast_index.destroy()
            release(*materialized_dfs)
            materialized_dfs = [documents]
        benchmark_index = BenchmarkIndex(items, error_rate, min_words)
        if empty_item_ids := benchmark_index.wordless_ids():
            warnings.warn(
                f"Benchmark items without words match nothing: {empty_item_ids}",
                stacklevel=2,
            )
        broadcast_index = documents.sparkSession.sparkContext.broadcast(benchmark_index)
        search_udf = make_batch_udf(
            documents.sparkSession,
            lambda texts, index=broadcast_index: index.value.search(texts.to_pylist()),
            _LEAKS,
        )
        merged_leaks = array_union("leaks", search_udf(valid_text()))
        documents = documents.withColumn("leaks", sort_array(merged_leaks))
    return documents


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    error_rate: float = ERROR_RATE,
    min_words: int = MIN_WORDS,
) -> DataFrame:
    """Drop the rows flagged by ``find_contamination``, preserving the input columns."""
    packed_df = documents.select("text", struct("*").alias("row"))
    annotated_df = find_contamination(packed_df, benchmark, error_rate, min_words)
    return annotated_df.filter(size("leaks") == 0).select("row.*")


def myers_distance(pattern: Sequence[Hashable], text: Iterable[Hashable]) -> int:
    """Return the minimum edit distance between a non-empty pattern and any substring of the text.

    The current column of the distance matrix is stored as two bit vectors, which mark its positive
    and negative vertical deltas.
    """
    symbol_masks = defaultdict(int)
    for position, symbol in enumerate(pattern):
        symbol_masks[symbol] |= 1 << position
    high_bit = 1 << len(pattern) - 1
    full_mask = (1 << len(pattern)) - 1
    vert_pos, vert_neg = full_mask, 0
    distance = min_distance = len(pattern)
    for symbol in text:
        match_mask = symbol_masks.get(symbol, 0)
        diag_zero = (
            ((match_mask & vert_pos) + vert_pos ^ vert_pos) | match_mask | vert_neg
        )
        horiz_pos = vert_neg | ~(diag_zero | vert_pos)
        horiz_neg = vert_pos & diag_zero
        distance += bool(horiz_pos & high_bit) - bool(horiz_neg & high_bit)
        min_distance = min(min_distance, distance)
        vert_pos = (horiz_neg << 1 | ~(diag_zero | horiz_pos << 1)) & full_mask
        vert_neg = horiz_pos << 1 & diag_zero & full_mask
    return min_distance


class BenchmarkIndex:
    """Search index of tokenized benchmark items, with their segments sorted by hash."""

    def __init__(
        self, items: Sequence[tuple[int | None, str]], error_rate: float, min_words: int
    ):
        self._ids = [item_id for item_id, _ in items]
        batches = [
            _words([text for _, text in items[offset : offset + _ITEMS_PER_BATCH]])
            for offset in range(0, len(items), _ITEMS_PER_BATCH)
        ]
        self._words = np.concatenate([batch.hashes for batch in batches])
        word_counts = np.concatenate([np.diff(batch.bounds) for batch in batches])
        self._bounds = arrays.lengths_to_offsets(word_counts)
        self._budgets = np.floor(np.round(word_counts * error_rate, 9)).astype(np.int64)
        self._budgets[word_counts < min_words] = 0

        segment_offsets = arrays.lengths_to_offsets(
            np.where(word_counts > 0, self._budgets + 1, 0)
        )
        item_idx = arrays.offsets_to_row_indices(segment_offsets)
        segment_idx = np.arange(len(item_idx)) - segment_offsets[item_idx]
        num_segments = self._budgets[item_idx] + 1
        starts = segment_idx * word_counts[item_idx] // num_segments
        lengths = (segment_idx + 1) * word_counts[item_idx] // num_segments - starts
        self._lengths = set(lengths.tolist())

        hashes = np.zeros(len(item_idx), np.uint64)
        for length, ngrams in self._ngrams(self._words):
            hashes[lengths == length] = ngrams[
                (self._bounds[item_idx] + starts)[lengths == length]
            ]
        order = np.argsort(hashes)
        self._hashes = hashes[order]
        self._owners = item_idx[order]
        self._starts = starts[order]
        self._may_be_piece = np.zeros(1 << _FILTER_BITS, bool)
        self._may_be_piece[arrays.hashes_to_buckets(hashes, _FILTER_BITS)] = True

    def wordless_ids(self) -> list[int | None]:
        """Return the IDs of items that contain no words."""
        return [
            self._ids[item_idx]
            for item_idx in np.flatnonzero(np.diff(self._bounds) == 0)
        ]

    def search(self, texts: list[str]) -> list[list[tuple[int | None, int]]]:
        """Return ``(item_id, edits)`` pairs per text for the items within their edit threshold."""
        words = _words(texts)
        positions, hashes = self._piece_hits(words.hashes)
        hit_offsets = np.searchsorted(positions, words.bounds)
        leaks = [[] for _ in texts]
        for row in np.flatnonzero(np.diff(hit_offsets)):
            start, stop = words.bounds[row : row + 2]
            document = words.hashes[start:stop]
            hits = slice(*hit_offsets[row : row + 2])
            leaks[row] += self._verified(
                document, positions[hits] - start, hashes[hits]
            )
        return leaks

    def _piece_hits(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start positions and hashes of exact segment matches, sorted by position."""
        positions = [np.empty(0, np.int64)]
        hashes = [np.empty(0, np.uint64)]
        for _, ngrams in self._ngrams(words):
            hits = np.flatnonzero(
                self._may_be_piece[arrays.hashes_to_buckets(ngrams, _FILTER_BITS)]
            )
            hits = hits[np.less(*self._pieces_with(ngrams[hits]))]
            positions.append(hits)
            hashes.append(ngrams[hits])
        positions = np.concatenate(positions)
        hashes = np.concatenate(hashes)
        order = np.argsort(positions)
        return positions[order], hashes[order]

    def _verified(
        self, document: np.ndarray, places: np.ndarray, hashes: np.ndarray
    ) -> Iterator[tuple[int | None, int]]:
        """Yield one document's matches, verified by edit distance around each segment hit."""
        positions_by_hash = defaultdict(list)
        segments_by_item = defaultdict(list)
        for position, segment_hash in zip(
            places.tolist(), hashes.tolist(), strict=True
        ):
            positions_by_hash[segment_hash].append(position)
        segments = arrays.concat_ranges(*self._pieces_with(np.unique(hashes)))
        candidates, inverse = np.unique(self._owners[segments], return_inverse=True)
        for segment in segments[self._may_be_in(document, candidates)[inverse]]:
            segments_by_item[self._owners[segment]].append(
                (int(self._hashes[segment]), self._starts[segment])
            )

        for item_idx, item_segments in segments_by_item.items():
            match_starts = {
                pos - start
                for segment_hash, start in item_segments
                for pos in positions_by_hash[segment_hash]
            }
            pattern = self._words[
                self._bounds[item_idx] : self._bounds[item_idx + 1]
            ].tolist()
            max_edits = int(self._budgets[item_idx])
            windows = _merge_candidate_windows(
                match_starts, max_edits, len(pattern) + max_edits
            )
            edits = min(
                myers_distance(pattern, document[window].tolist()) for window in windows
            )
            if edits <= max_edits:
                yield self._ids[item_idx], edits

    def _may_be_in(self, document: np.ndarray, candidates: np.ndarray) -> np.ndarray:
        """Return a mask of the candidate items that pass the n-gram count filter.

        Each edit changes at most n of an item's n-grams, so the item cannot match if more than n
        per allowed edit are missing from the document. Bucket collisions only cause false
        positives, which verification removes.
        """
        starts = self._bounds[candidates]
        stops = self._bounds[candidates + 1]
        words = self._words[arrays.concat_ranges(starts, stops)]
        candidate_idx = np.repeat(np.arange(len(candidates)), stops - starts)
        hash_bits = min(len(document).bit_length() + 5, _FILTER_BITS + 4)
        may_match = np.ones(len(candidates), bool)
        ngrams = (
            arrays.ngram_hashes(tokens, _COUNTED_NGRAMS) for tokens in (words, document)
        )
        for length, (item_ngrams, doc_ngrams) in enumerate(
            zip(*ngrams, strict=True), 1
        ):
            is_absent = np.ones(1 << hash_bits, bool)
            is_absent[arrays.hashes_to_buckets(doc_ngrams, hash_bits)] = False
            start_items = candidate_idx[: len(item_ngrams)]
            end_items = candidate_idx[length - 1 :]
            missing = start_items[
                is_absent[arrays.hashes_to_buckets(item_ngrams, hash_bits)]
                & (start_items == end_items)
            ]
            may_match &= (
                np.bincount(missing, minlength=len(candidates))
                <= length * self._budgets[candidates]
            )
        return may_match

    def _pieces_with(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and stop indices of the segments matching each hash."""
        return self._hashes.searchsorted(hashes, "left"), self._hashes.searchsorted(
            hashes, "right"
        )

    def _ngrams(self, words: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        all_ngrams = enumerate(
            arrays.ngram_hashes(words, max(self._lengths, default=1)), 1
        )
        return (
            (length, hashes) for length, hashes in all_ngrams if length in self._lengths
        )


def _words(texts: Sequence[str]) -> arrays.Words:
    normalized = [unicodedata.normalize("NFKC", text).casefold() for text in texts]
    return arrays.Words.of(normalized, symbols=False)


def _merge_candidate_windows(
    match_starts: set[int], before: int, after: int
) -> list[slice]:
    """Build a window around each match start, merging overlaps so no word is verified twice."""
    windows = []
    for match_start in sorted(match_starts):
        start = max(match_start - before, 0)
        if windows and start <= windows[-1].stop:
            start = windows.pop().start
        windows.append(slice(start, match_start + after))
    return windows


def _iter_benchmark_blocks(
    benchmark: DataFrame,
) -> Iterator[list[tuple[int | None, str]]]:
    block, num_chars = [], 0
    for item_id, text in (
        benchmark.select("item_id", valid_text()).distinct().toLocalIterator()
    ):
        if block and num_chars + len(text) > BLOCK_CHARS:
            yield block
            block, num_chars = [], 0
        block.append((item_id, text))
        num_chars += len(text) + 1
    if block:
        yield block
