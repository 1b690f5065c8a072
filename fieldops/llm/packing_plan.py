"""Plan sequence packing from a histogram of piece lengths.

Sequences with the same layout are planned together, so running time and plan size depend on the
capacity rather than the size of the corpus.
"""

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np

MAX_COMBINATION_SIZE = 3


class Pattern(NamedTuple):
    """A sequence layout: unused capacity, (length, piece count) pairs and number of sequences."""

    room: int
    contents: tuple[tuple[int, int], ...]
    sequences: int

    def plus(self, length: int, pieces: int, sequences: int) -> "Pattern":
        return Pattern(
            self.room - length * pieces, (*self.contents, (length, pieces)), sequences
        )


class Slot(NamedTuple):
    """The placement of same-length pieces ranked ``first_rank`` to ``last_rank``, inclusive."""

    length: int
    first_rank: int
    last_rank: int
    per_sequence: int
    first_sequence: int
    first_offset: int


def plan_sequences(counts: Mapping[int, int], capacity: int) -> list[Pattern]:
    """Pack ``counts[length]`` pieces of each length, aiming to minimize the number of sequences.

    In decreasing length order, search for one, two or three available pieces that exactly fill a
    piece's remaining capacity, and use that combination as often as the counts allow. The remaining
    pieces are packed with best-fit decreasing.

    In a small corpus, triples can exhaust short pieces that are needed elsewhere. Plans are
    therefore also built without triples and without pairs, and the one with fewest sequences is used.
    """
    if not all(0 < length <= capacity for length in counts):
        raise ValueError(f"Every piece must have from 1 to {capacity} tokens.")
    plans = (
        _build_patterns(_PieceInventory(counts, capacity, max_size))
        for max_size in range(MAX_COMBINATION_SIZE, 0, -1)
    )
    return min(
        plans, key=lambda patterns: sum(pattern.sequences for pattern in patterns)
    )


def assign_slots(patterns: list[Pattern]) -> Iterator[Slot]:
    """Yield slots mapping each length's piece ranks to sequence ids, both zero-based."""
    next_rank, sequence_id = Counter(), 0
    for pattern in patterns:
        offset = 0
        for length, pieces in pattern.contents:
            first_rank = next_rank[length]
            next_rank[length] += pieces * pattern.sequences
            yield Slot(
                length, first_rank, next_rank[length] - 1, pieces, sequence_id, offset
            )
            offset += length * pieces
        sequence_id += pattern.sequences


class _PieceInventory:
    """Counts of unassigned pieces, with a subset-sum index over their lengths.

    ``_ways[k, total]`` counts the combinations of k pieces with that total length. Totals are small
    enough to be array indices. A combination has at most ``max_size`` pieces, so no more than that
    are indexed per length.
    """

    def __init__(self, counts: Mapping[int, int], capacity: int, max_size: int):
        self.capacity, self._most = capacity, max_size
        self.counts = [0] * (capacity + 1)
        self._ways = np.zeros((max_size + 1, capacity + 1), np.int64)
        self._ways[0, 0] = 1
        for length, count in counts.items():
            self.change(length, count)

    def change(self, length: int, delta: int) -> None:
        indexed_before = min(self.counts[length], self._most)
        self.counts[length] += delta
        indexed_after = min(self.counts[length], self._most)
        for _ in range(indexed_before, indexed_after):
            for size in range(self._most, 0, -1):
                self._ways[size, length:] += self._ways[size - 1, :-length]
        for _ in range(indexed_after, indexed_before):
            for size in range(1, self._most + 1):
                self._ways[size, length:] -= self._ways[size - 1, :-length]

    def complement(self, length: int) -> list[int] | None:
        """Find the fewest other pieces that exactly fill a sequence with one piece of this length."""
        gap = self.capacity - length
        self.change(length, -1)
        sizes = np.flatnonzero(self._ways[:, gap])
        combination = self._combination(int(sizes[0]), gap) if sizes.size else None
        self.change(length, 1)
        return combination

    def _combination(self, size: int, total: int) -> list[int] | None:
        """Find the most balanced combination summing to ``total``, saving short pieces for gaps."""
        if not self._ways[size, total]:
            return None
        if size <= 1:
            return [total] * size
        min_lengths = np.arange(total // size, 0, -1)
        is_feasible = (self._ways[1, min_lengths] > 0) & (
            self._ways[size - 1, total - min_lengths] > 0
        )
        for length in min_lengths[is_feasible].tolist():
            self.change(length, -1)
            other_lengths = self._combination(size - 1, total - length)
            self.change(length, 1)
            if other_lengths:
                return [*other_lengths, length]
        return None


def _build_patterns(inventory: _PieceInventory) -> list[Pattern]:
    """Build a packing plan. Pieces over half the capacity each need their own sequence, so fill
    those sequences first (exact fit, then best fit) before opening new ones for shorter pieces.
    """
    capacity = inventory.capacity
    empty = Pattern(capacity, (), 0)
    long_lengths = range(capacity, capacity // 2, -1)
    short_lengths = range(capacity // 2, 0, -1)

    exact_fit = [
        pattern
        for length in long_lengths
        for pattern in _pack_exact_fit(inventory, length)
    ]
    best_fit = [
        empty.plus(length, 1, inventory.counts[length])
        for length in long_lengths
        if inventory.counts[length]
    ]
    for length in long_lengths:
        inventory.change(length, -inventory.counts[length])
    for length in short_lengths:
        _pack_best_fit(inventory, length, best_fit)

    exact_fit += [
        pattern
        for length in short_lengths
        for pattern in _pack_exact_fit(inventory, length)
    ]
    best_fit.append(empty._replace(sequences=sum(inventory.counts)))
    for length in short_lengths:
        _pack_best_fit(inventory, length, best_fit)
    return exact_fit + [pattern for pattern in best_fit if pattern.contents]


def _pack_exact_fit(inventory: _PieceInventory, length: int) -> Iterator[Pattern]:
    while (
        inventory.counts[length]
        and (other_lengths := inventory.complement(length)) is not None
    ):
        contents = Counter([length, *other_lengths])
        sequences = min(
            inventory.counts[piece_length] // pieces
            for piece_length, pieces in contents.items()
        )
        for piece_length, pieces in contents.items():
            inventory.change(piece_length, -pieces * sequences)
        yield Pattern(0, tuple(contents.items()), sequences)


def _pack_best_fit(
    inventory: _PieceInventory, length: int, sorted_patterns: list[Pattern]
) -> None:
    """Pack pieces of one length into the best-fitting sequences until none remain or fit."""
    while inventory.counts[length] and (
        index := bisect_left(sorted_patterns, (length,))
    ) < len(sorted_patterns):
        best_fit = sorted_patterns.pop(index)
        pieces = min(best_fit.room // length, inventory.counts[length])
        sequences = min(best_fit.sequences, inventory.counts[length] // pieces)
        inventory.change(length, -pieces * sequences)
        insort(sorted_patterns, best_fit.plus(length, pieces, sequences))
        if sequences < best_fit.sequences:
            insort(
                sorted_patterns,
                best_fit._replace(sequences=best_fit.sequences - sequences),
            )
