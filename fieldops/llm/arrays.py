"""Batches of texts as flat NumPy arrays: code points, word hashes and sparse feature counts.

Row ``i`` of a flat array spans ``offsets[i]`` to ``offsets[i + 1]`` (``bounds`` on the classes).
"""

import sys
import unicodedata
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cache
from itertools import pairwise

import numpy as np

# Character kinds. Values >= DIGIT are word characters, and values >= LOWER are letters.
SPACE, SYMBOL, DIGIT, MARK, LOWER, UPPER, IDEOGRAPH = range(7)

# Hashing uses about 100 bytes per item, so very long texts are hashed in windows of this size.
WINDOW = 1 << 19

# Code points of scripts written without spaces: Thai and Lao, kana, and the Han ideographs.
_UNSPACED_SCRIPT_RANGES = (
    (0x0E00, 0x0F00),
    (0x3040, 0x3100),
    (0x3400, 0xA000),
    (0x20000, 0x32400),
)
_END_OF_MARKS = 0x1F000

# Odd 64-bit multipliers: the golden ratio and those of the SplitMix64 finaliser.
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, stop)`` into one array."""
    offsets = lengths_to_offsets(stops - starts)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], stops - starts)


def iter_windows(length: int, overlap: int) -> Iterator[slice]:
    """Yield one or more slices of ``WINDOW`` items, each with ``overlap`` items of lookahead."""
    return (
        slice(start, start + WINDOW + overlap)
        for start in range(0, max(length, 1), WINDOW)
    )


def row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each row separately, so its rounding error is independent of the rest of the batch."""
    sums = np.zeros(len(offsets) - 1, np.result_type(values, np.int64))
    nonempty_rows = np.flatnonzero(np.diff(offsets))
    sums[nonempty_rows] = np.add.reduceat(
        values, offsets[nonempty_rows], dtype=sums.dtype
    )
    return sums


def to_code_points(
    texts: Sequence[str], padding: int = 1
) -> tuple[np.ndarray, np.ndarray]:
    """Return code points and offsets, with one space before each text and ``padding`` after it."""
    padded = [f" {text}{' ' * padding}" for text in texts]
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), "<u4")
    return code_points, lengths_to_offsets([len(text) for text in padded])


@cache
def character_kinds() -> np.ndarray:
    """Build the lookup table from code point to character kind."""
    characters = np.arange(sys.maxunicode + 1, dtype="<u4").view("<U1")
    is_letter = np.char.isalpha(characters)
    kinds = np.full(len(characters), SYMBOL, np.uint8)
    kinds[np.char.isspace(characters)] = SPACE
    kinds[np.char.isnumeric(characters)] = DIGIT
    kinds[
        [n for n in range(_END_OF_MARKS) if unicodedata.category(chr(n))[0] == "M"]
    ] = MARK
    kinds[is_letter] = LOWER
    kinds[is_letter & np.char.isupper(characters)] = UPPER
    for start, stop in _UNSPACED_SCRIPT_RANGES:
        kinds[start:stop][is_letter[start:stop]] = IDEOGRAPH
    return kinds


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to 64-bit integers."""
    mixed = values.astype(np.uint64) + _GOLDEN_GAMMA
    for shift, multiplier in zip((30, 27), _MIX_MULTIPLIERS, strict=True):
        mixed = (mixed ^ (mixed >> np.uint64(shift))) * multiplier
    return mixed ^ (mixed >> np.uint64(31))


def ngram_hashes(items: np.ndarray, max_n: int) -> Iterator[np.ndarray]:
    """Yield the hashes of all complete n-grams for each n from 1 to ``max_n``.

    Only the high bits are well mixed.
    """
    items = items.astype(np.uint64, copy=False)
    hashes = items * _GOLDEN_GAMMA
    yield hashes
    for n in range(1, max_n):
        hashes = (hashes[:-1] + items[n:]) * _GOLDEN_GAMMA
        yield hashes


def hashes_to_buckets(hashes: np.ndarray, bits: int) -> np.ndarray:
    return (hashes >> np.uint64(64 - bits)).view(np.int64)


@dataclass(frozen=True)
class Words:
    """Hashed tokens: alphanumeric runs, symbol runs, and single characters of unspaced scripts."""

    hashes: np.ndarray
    first_kinds: np.ndarray
    last_kinds: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: Sequence[str], symbols: bool) -> "Words":
        """Tokenize texts into words. If ``symbols`` is false, symbols are treated as delimiters."""
        code_points, offsets = to_code_points(texts)
        spaces = WINDOW + np.flatnonzero(code_points[WINDOW:] == ord(" "))
        splits = np.unique(
            spaces[spaces.searchsorted(np.arange(WINDOW, len(code_points), WINDOW))]
        )
        chunks = [
            cls._among(code_points[start:stop], offsets - start, symbols)
            for start, stop in pairwise([0, *splits, len(code_points)])
        ]
        return cls(
            np.concatenate([chunk.hashes for chunk in chunks]),
            np.concatenate([chunk.first_kinds for chunk in chunks]),
            np.concatenate([chunk.last_kinds for chunk in chunks]),
            sum(chunk.bounds for chunk in chunks),
        )

    @classmethod
    def _among(
        cls, code_points: np.ndarray, offsets: np.ndarray, symbols: bool
    ) -> "Words":
        kinds = character_kinds().take(code_points)
        classes = np.where(kinds == IDEOGRAPH, kinds, np.minimum(kinds, DIGIT))
        is_start = kinds == IDEOGRAPH
        is_start[1:] |= classes[1:] != classes[:-1]
        is_start[:1] = True
        starts = np.flatnonzero(is_start)
        lengths = np.diff(starts, append=len(code_points))

        positions = np.arange(len(code_points)) - np.repeat(starts, lengths)
        position_factors = mix64(np.arange(lengths.max(initial=0)))
        sums = np.add.reduceat(position_factors.take(positions) * code_points, starts)

        is_token = classes[starts] >= (SYMBOL if symbols else DIGIT)
        starts = starts[is_token]
        lengths = lengths[is_token]
        first_kinds = kinds[starts]
        last_kinds = kinds[starts + lengths - 1]
        return cls(
            mix64(sums[is_token]),
            first_kinds,
            last_kinds,
            np.searchsorted(starts, offsets),
        )


@dataclass(frozen=True)
class SparseRows:
    """A matrix in compressed sparse row (CSR) format."""

    columns: np.ndarray
    values: np.ndarray
    bounds: np.ndarray

    @classmethod
    def counting(
        cls, rows: np.ndarray, columns: np.ndarray, num_rows: int, column_bits: int
    ) -> "SparseRows":
        """Build a matrix that counts the occurrences of each (row, column) pair."""
        index_dtype = np.promote_types(
            np.min_scalar_type(num_rows << column_bits), np.uint32
        )
        cells = (rows << column_bits | columns).astype(index_dtype)
        cells, counts = np.unique(cells, return_counts=True)
        cells = cells.astype(np.int64)
        offsets = np.searchsorted(cells, np.arange(num_rows + 1) << column_bits)
        return cls(cells & ((1 << column_bits) - 1), counts.astype(np.float64), offsets)

    def plus(self, other: "SparseRows") -> "SparseRows":
        """Add two matrices with the same number of rows."""
        rows = np.concatenate(
            [offsets_to_row_indices(self.bounds), offsets_to_row_indices(other.bounds)]
        )
        columns = np.concatenate([self.columns, other.columns])
        num_columns = columns.max(initial=0) + 1
        cells, inverse = np.unique(rows * num_columns + columns, return_inverse=True)
        values = np.bincount(inverse, np.concatenate([self.values, other.values]))
        offsets = np.searchsorted(cells, np.arange(len(self.bounds)) * num_columns)
        return SparseRows(cells % num_columns, values, offsets)

    def dot(self, weights: np.ndarray) -> np.ndarray:
        return row_sums(weights.take(self.columns) * self.values, self.bounds)

    def row(self, number: int) -> tuple[np.ndarray, np.ndarray]:
        entries = slice(self.bounds[number], self.bounds[number + 1])
        return self.columns[entries], self.values[entries]
