"""Seeded random columns that are deterministic across partitioning, row order and task retries."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from itertools import accumulate

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_add,
    floor,
    get,
    lit,
    rint,
    shiftrightunsigned,
    xxhash64,
)

from fieldops.functions import ColumnOrName

DEFAULT_SEED = 42
_DOUBLE_BITS = 53


@dataclass(frozen=True)
class SeededRandom:
    """Deterministic random value generator for rows identified by ``key``.

    Each draw hashes the seed, the scope, the draw name and the key. Draws that differ in any
    of these are independent; identical inputs always produce the same value.
    """

    key: ColumnOrName
    seed: int = DEFAULT_SEED
    scope: str = ""

    def fraction(self, name: str) -> Column:
        """Sample a double uniformly from [0, 1)."""
        stream_seed = xxhash64(lit(f"{self.seed}:{self.scope}:{name}"))
        bits = xxhash64(stream_seed, self.key)
        return shiftrightunsigned(bits, 64 - _DOUBLE_BITS) / float(2**_DOUBLE_BITS)

    def chance(self, name: str, probability: float) -> Column:
        """Return true with the given probability."""
        return self.fraction(name) < probability

    def integer(self, name: str, low: int, high: int) -> Column:
        """Sample an integer uniformly from ``low`` to ``high``, inclusive."""
        return floor(self.fraction(name) * (high - low + 1)) + low

    def real(self, name: str, low: float, high: float, places: int) -> Column:
        """Sample uniformly from ``low`` to ``high``, rounded to ``places`` decimal places."""
        return (
            rint((self.fraction(name) * (high - low) + low) * 10**places) / 10**places
        )

    def day(self, name: str, start: date, end: date) -> Column:
        """Sample a date uniformly from ``start`` to ``end``, inclusive."""
        return date_add(
            lit(start), self.integer(name, 0, (end - start).days).cast("int")
        )

    def choice(self, name: str, values: Sequence) -> Column:
        """Sample one of ``values`` with equal probability."""
        return get(
            lit(list(values)), self.integer(name, 0, len(values) - 1).cast("int")
        )

    def weighted(self, name: str, weights: Mapping[str, float]) -> Column:
        """Sample a key of ``weights`` with probability proportional to its weight."""
        *bounds, total_weight = accumulate(weights.values())
        sample = self.fraction(name) * total_weight
        index = sum(((sample >= bound).cast("int") for bound in bounds), lit(0))
        return get(lit(list(weights)), index)
