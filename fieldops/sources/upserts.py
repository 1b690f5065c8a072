"""Key-based lookups and upserts on a stored table that access only the affected blocks."""

from collections import Counter
from collections.abc import Collection, Container, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    expr,
    isnull,
    lit,
    pmod,
    struct,
)
from pyspark.sql.types import StructType

from fieldops.functions import integer_divide
from fieldops.functions.keys import KeyFormat
from fieldops.operators.joins import (
    fits_broadcast,
    bloom_might_contain,
    avoid_broadcast_if_large,
)
from fieldops.sources.blocks import (
    BLOCK,
    MAX_BLOCKS,
    NUMBERS_PER_BLOCK,
    rebalance_by_block,
    number_block,
    count_rows_by_block,
)
from fieldops.sources.commits import StoredTable

IN_STORED_BLOCK = "in_stored_block"
MIN_BLOCK_WIDTH = 25_000
_ROWS_PER_TASK = 250_000


def compute_block_width(row_count: int) -> int:
    """Return the number of ids per block, allowing for 4x table growth within ``MAX_BLOCKS``."""
    return max(MIN_BLOCK_WIDTH, 4 * row_count // MAX_BLOCKS)


@dataclass(frozen=True)
class KeyedSection:
    """A table section uniquely keyed by its first column and range-partitioned into blocks by id.

    The ``block_width`` entry in the table's ``notes`` sets the number of ids per block.
    """

    name: str
    columns: str
    key_format: KeyFormat | None = None

    def read(
        self, table: StoredTable, blocks: Container[int] | None = None
    ) -> DataFrame:
        return table.read(self.columns, self.name, blocks)

    def blocks(self, table: StoredTable) -> set[int]:
        return set(map(int, table.slots.get(self.name, ())))

    def located(self, table: StoredTable, df: DataFrame) -> DataFrame:
        """Add the ``IN_STORED_BLOCK`` flag. If it is false, the row's key is definitely new."""
        with_block = df.withColumn(BLOCK, self._block(table))
        return with_block.withColumn(
            IN_STORED_BLOCK, _block_filter(self.blocks(table))
        ).drop(BLOCK)

    def touched_by(self, table: StoredTable, df: DataFrame) -> Counter[int]:
        """Count rows per block. Reusable as ``block_counts`` for any section with the same keys."""
        return count_rows_by_block(df, self._block(table))

    def matching(
        self,
        table: StoredTable,
        keys: DataFrame,
        block_counts: Counter[int] | None = None,
    ) -> DataFrame:
        """Return the stored rows whose key is in ``keys``. Large sets are never broadcast."""
        key = self._names[0]
        block_counts = (
            self.touched_by(table, keys) if block_counts is None else block_counts
        )
        candidates = self.read(table, block_counts)
        lookup_keys = keys.select(key)
        if not fits_broadcast(lookup_keys, block_counts.total()):
            lookup_keys, may_match = self._sieve(table, lookup_keys, block_counts)
            candidates = candidates.filter(may_match)
        matched = candidates.join(lookup_keys, key, "semi")
        return avoid_broadcast_if_large(matched, block_counts.total())

    def stage(self, table: StoredTable, df: DataFrame) -> StoredTable:
        """Stage a full overwrite of the section with ``df``."""
        df = rebalance_by_block(df.select(self._names), self._block(table))
        return table.stage(df, self.name)

    def stage_once(
        self, table: StoredTable, df: DataFrame, row_count: int
    ) -> StoredTable:
        """Like ``stage``, but drop exact duplicates in the same shuffle that partitions by block.

        Very wide blocks and ids with no numeric part are split across shuffle partitions.
        """
        sub_block = integer_divide(
            pmod(self._number, self._width(table)), NUMBERS_PER_BLOCK
        )
        hash_bucket = pmod(F.hash(self._names[0]), MAX_BLOCKS)
        partition_cols = {
            BLOCK: self._block(table),
            "_piece": coalesce(sub_block, hash_bucket),
        }
        num_partitions = max(
            table.spark.sparkContext.defaultParallelism, row_count // _ROWS_PER_TASK + 1
        )
        partitioned = (
            df.select(self._names)
            .withColumns(partition_cols)
            .repartition(num_partitions, *partition_cols)
        )
        return table.stage(partitioned.distinct().drop("_piece"), self.name)

    def upsert(
        self,
        table: StoredTable,
        changes: DataFrame,
        block_counts: Counter[int] | None = None,
        updates: DataFrame | None = None,
    ) -> StoredTable:
        """Stage an upsert of ``changes``, which must have unique keys.

        Each affected block is written once. A small change set shuffles no stored rows, and a large
        one shuffles only those it may replace. These are rebalanced by block after the join;
        otherwise every task would write a file to every block. Pass ``updates`` as the subset of
        changes that may match an existing key when the rest are known to be inserts.
        """
        key = self._names[0]
        block = self._block(table)
        changes = changes.select(self._names)
        block_counts = (
            self.touched_by(table, changes) if block_counts is None else block_counts
        )
        existing = self.read(table, block_counts)
        update_keys = (changes if updates is None else updates).select(key)
        if fits_broadcast(update_keys, block_counts.total()):
            unchanged = existing.join(broadcast(update_keys), key, "anti")
        else:
            update_keys, may_match = self._sieve(table, update_keys, block_counts)
            unchanged = existing.filter(~may_match)
            changes = changes.unionByName(
                existing.filter(may_match).join(update_keys, key, "anti")
            )
        merged = unchanged.withColumn(BLOCK, block).unionByName(
            rebalance_by_block(changes, block)
        )
        return table.stage_blocks(merged, block_counts, self.name)

    @property
    def _names(self) -> list[str]:
        return StructType.fromDDL(self.columns).names

    @property
    def _number(self) -> Column:
        key = self._names[0]
        return self.key_format.number(key) if self.key_format else col(key)

    def _width(self, table: StoredTable) -> int:
        return table.notes.get("block_width", MIN_BLOCK_WIDTH)

    def _block(self, table: StoredTable) -> Column:
        return number_block(self._number, self._width(table))

    def _sieve(
        self, table: StoredTable, keys: DataFrame, block_counts: Counter[int]
    ) -> tuple[DataFrame, Column]:
        """Prune a large key set to existing blocks and return it with a Bloom filter predicate."""
        blocks = self.blocks(table).intersection(block_counts)
        if not blocks:
            return keys.limit(0), lit(False)
        keys = (
            keys.withColumn(BLOCK, self._block(table))
            .filter(_block_filter(blocks))
            .drop(BLOCK)
        )
        row_count = sum(block_counts[block] for block in blocks)
        return avoid_broadcast_if_large(
            keys, block_counts.total()
        ), bloom_might_contain(keys, self._names[0], row_count)


def _block_filter(blocks: Collection[int]) -> Column:
    return expr(f"{BLOCK} IN ({', '.join(map(str, blocks))})") if blocks else lit(False)


def newer(
    changes: DataFrame, known: DataFrame, key: str, version: Sequence[str]
) -> DataFrame:
    """Return changes with a new key or a higher version, with the ``known`` row as a struct.

    Comparing versions makes applying changes idempotent and independent of batching and order.
    """
    known = known.select(key, struct("*").alias("known"))
    known_version = struct(*(f"known.{name}" for name in version))
    return changes.join(known, key, "left").filter(
        isnull("known") | (struct(*version) > known_version)
    )
