"""Incremental upserts from a feed into a stored fact table between full loads."""

from collections import Counter
from collections.abc import Container

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnull, struct, when
from pyspark.sql.types import StructType

from fieldops.functions.keys import ORDER_KEY, TICKET_KEY, VISIT_KEY
from fieldops.operators.feeds import ORDER_VERSION_COLUMNS
from fieldops.operators.joins import avoid_broadcast_if_large
from fieldops.operators.skew import estimate_salt_counts, key_hash
from fieldops.sources.commits import ROWS
from fieldops.sources.schemas import FACTS, get_primary_key
from fieldops.sources.scratch import materialize, release
from fieldops.sources.tables import ROW_INDEX, Tables
from fieldops.sources.upserts import (
    IN_STORED_BLOCK,
    KeyedSection,
    compute_block_width,
    newer,
)
from fieldops.warehouse import Warehouse

# Key format and version columns for each fact table; the higher version is the newer row. Tickets
# are versioned by repeat_fault because their only possible update is being flagged as a repeat.
_IDS_AND_VERSIONS = {
    "fact_orders": (ORDER_KEY, ORDER_VERSION_COLUMNS),
    "fact_fault_tickets": (TICKET_KEY, "repeat_fault boolean"),
    "fact_engineer_visits": (VISIT_KEY, "message_id bigint"),
}


class IncrementalFactTable:
    """A fact table in its declared schema, with a ledger tracking the rows upserted from a feed.

    The ledger holds each upserted row's version and its original value, ``as_loaded``, which is
    null for inserts. Rows and ledger are committed together, and a full load resets the ledger.
    """

    def __init__(self, warehouse: Warehouse, name: str):
        self.warehouse = warehouse
        self.name = name
        self.key = get_primary_key(name)
        self.table = warehouse.stored(name)
        key_format, version_ddl = _IDS_AND_VERSIONS[name]
        self._version = StructType.fromDDL(version_ddl).names
        self._rows = KeyedSection(ROWS, FACTS[name].toDDL(), key_format)
        ledger_ddl = (
            f"{self.key} string, {version_ddl}, as_loaded {FACTS[name].simpleString()}"
        )
        self._ledger = KeyedSection("ledger", ledger_ddl, key_format)

    @property
    def load(self) -> str | None:
        """The ID of the full load the table is based on, or None if it has never been loaded."""
        if self.table.exists:
            return self.table.notes.get("load")
        has_files = self.warehouse.has(self.name)
        return (
            self.warehouse.signature(self.warehouse.folders(self.name))
            if has_files
            else None
        )

    def prepare(self, source: Tables, block_width: int | None) -> None:
        """Deduplicate and partition the table into blocks, unless done since the last full load."""
        if "block_width" in self.table.notes:
            return
        tables = self.warehouse if self.warehouse.has(self.name) else source
        df = tables.read(self.name)
        row_count = df.count()
        target = self.table.noting(
            block_width=block_width or compute_block_width(row_count), load=self.load
        )
        # Deduplicate hot keys first to avoid skew: all duplicates of a row would go to one task.
        if salt_counts := estimate_salt_counts(
            tables.read_indexed(self.name), [self.key], [self.key, ROW_INDEX]
        ):
            is_hot_key = key_hash([self.key]).isin(*salt_counts)
            df = df.filter(~is_hot_key).union(df.filter(is_hot_key).distinct())
        staged = self._rows.stage_once(target, df, row_count)
        self.table = self.warehouse.commit(self.name, staged, free_of_copies=True)

    def apply(self, batch_df: DataFrame) -> None:
        """Upsert new and updated rows, and commit them along with any other staged changes.

        The batch must have one versioned row per key. Rows in blocks that the table does not have
        yet are inserted without a lookup.
        """
        batch_df = materialize(self._rows.located(self.table, batch_df))
        batch_blocks = self._rows.touched_by(self.table, batch_df)
        stored_blocks = self._rows.blocks(self.table)
        upserts_df = materialize(
            self._changes_among(batch_df.filter(IN_STORED_BLOCK), batch_blocks)
        )
        inserts_df = batch_df.filter(~col(IN_STORED_BLOCK))
        new_blocks = Counter(
            {
                block: batch_blocks[block]
                for block in batch_blocks.keys() - stored_blocks
            }
        )
        if changed_blocks := self._rows.touched_by(self.table, upserts_df) + new_blocks:
            changes_df = upserts_df.unionByName(inserts_df, allowMissingColumns=True)
            staged = self._rows.upsert(
                self.table, changes_df, changed_blocks, upserts_df
            )
            staged = self._ledger.upsert(staged, changes_df, changed_blocks, upserts_df)
            self.table = self.warehouse.commit(self.name, staged, free_of_copies=True)
        release(batch_df, upserts_df)

    def rows(self, blocks: Container[int] | None = None) -> DataFrame:
        return self._rows.read(self.table, blocks)

    def matching(
        self, ids: DataFrame, block_counts: Counter[int] | None = None
    ) -> DataFrame:
        return self._rows.matching(self.table, ids, block_counts)

    def ledger(self) -> DataFrame:
        return self._ledger.read(self.table)

    def rows_with(self, ledger_column: Column) -> DataFrame:
        """Return the rows with a column derived from their ledger entry, or null without one.

        A row and its entry share a block, so blocks with no ledger entries skip the join.
        """
        ledger_df = self.ledger().select(self.key, ledger_column)
        ledger_blocks = self._ledger.blocks(self.table)
        joined_df = self.rows(ledger_blocks).join(
            avoid_broadcast_if_large(ledger_df, ledger_df.count()), self.key, "left"
        )
        unchanged_df = self.rows(self._rows.blocks(self.table) - ledger_blocks)
        return joined_df.unionByName(unchanged_df, allowMissingColumns=True)

    def fed_rows(self) -> DataFrame:
        """Return the rows upserted from a feed, with their version columns."""
        versions_df = self.ledger().drop("as_loaded", *FACTS[self.name].names[1:])
        return self.matching(versions_df).join(versions_df, self.key)

    def as_loaded(self) -> DataFrame:
        """Return the deduplicated rows as of the last full load, ignoring later feed changes."""
        ledger_df = self.ledger()
        upserted_df = avoid_broadcast_if_large(ledger_df, ledger_df.count())
        unchanged_df = self.warehouse.read_once(self.name).join(
            upserted_df, self.key, "anti"
        )
        return unchanged_df.union(
            ledger_df.dropna(subset="as_loaded").select("as_loaded.*")
        )

    def _changes_among(
        self, batch_df: DataFrame, batch_blocks: Counter[int]
    ) -> DataFrame:
        """Return rows newer than their ledger entry, with the original row in ``as_loaded``."""
        ledger_df = self._ledger.matching(self.table, batch_df, batch_blocks)
        stored_df = self.matching(batch_df, batch_blocks).select(
            self.key, struct("*").alias("stored")
        )
        as_loaded = when(isnull("known"), col("stored")).otherwise(
            col("known.as_loaded")
        )
        return (
            newer(batch_df, ledger_df, self.key, self._version)
            .join(stored_df, self.key, "left")
            .withColumn("as_loaded", as_loaded)
            .drop("known", "stored")
        )
