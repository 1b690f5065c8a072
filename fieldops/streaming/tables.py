"""State tables that streaming jobs write per micro-batch, using a bounded number of directories.

Batches rotate through a fixed set of directories. After a restart, Spark replays the unfinished
batch with the same id and rows. The replay overwrites its own directory, so writes are idempotent.
"""

import re
from collections.abc import Container, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, lit
from pyspark.sql.types import StructType

from fieldops.operators.sequences import latest
from fieldops.sources import files
from fieldops.sources.blocks import BLOCK, repartition_by_salted_block
from fieldops.sources.commits import StoredTable
from fieldops.sources.literals import literal_frame

BATCH = "batch"

# Compaction interval. Must stay the same for the lifetime of a state directory.
BATCHES_PER_FOLD = 12
_SNAPSHOT_SLOTS = 3


@dataclass(frozen=True)
class BatchLog:
    """A block-partitioned changelog where each batch's rows supersede earlier ones by key.

    Recent batches are periodically compacted into a snapshot of the latest row per key, sorted by
    key. Reads scan only that snapshot and later batches, however long the stream has run. The block
    must be determined by the key. Tombstones (rows matching ``withdrawn``) are eventually purged.
    """

    spark: SparkSession
    path: str
    columns: str
    key: Sequence[str]
    block: Column
    withdrawn: Column

    def write(self, rows: DataFrame, batch_id: int) -> DataFrame:
        """Write a batch's rows and read them back. Must be called for every batch, even empty."""
        snapshot = self._folded()
        if batch_id - _get_last_compacted_batch(snapshot) > BATCHES_PER_FOLD:
            self._fold(snapshot, through=batch_id - 1)
        # Use one more slot than the uncompacted batch limit to avoid overwriting one being read.
        slot_path = f"{self.path}/recent/turn={batch_id % (BATCHES_PER_FOLD + 1)}"
        (
            repartition_by_salted_block(
                rows.select(StructType.fromDDL(self.columns).names), self.block
            )
            .withColumn(BATCH, lit(batch_id))
            .sortWithinPartitions(BATCH, BLOCK, *self.key)
            .write.option("partitionOverwriteMode", "static")
            .parquet(slot_path, mode="overwrite", partitionBy=[BATCH, BLOCK])
        )
        return self._read_recent(files.matching(self.spark, f"{slot_path}/{BATCH}=*"))

    def write_unseen(self, rows: DataFrame, batch_id: int) -> DataFrame:
        """Write and return the distinct rows whose key is not in any earlier batch."""
        key = list(self.key)
        # Semi join first so that a small batch is broadcast and the history is not shuffled.
        existing = self.before(batch_id, near=rows).join(
            rows.select(key).distinct(), key, "semi"
        )
        return self.write(rows.distinct().join(existing, key, "anti"), batch_id)

    def read(self, blocks: Container[int] | None = None) -> DataFrame:
        """Read all rows, or only those in ``blocks``. Files in pruned blocks are never listed."""
        snapshot = self._folded()
        recent_paths = [
            path
            for path, (batch_id, block) in self._recent().items()
            if batch_id > _get_last_compacted_batch(snapshot)
            and (blocks is None or block in blocks)
        ]
        return snapshot.read(self._schema, blocks=blocks).union(
            self._read_recent(recent_paths)
        )

    def near(self, rows: DataFrame) -> DataFrame:
        """Read the blocks covering ``rows``, filtered to their leading key's range if present."""
        if not files.exists(self.spark, self.path):
            return self.read([])
        leading_key = col(self.key[0]) if self.key[0] in rows.columns else lit(0)
        agg_exprs = collect_set(self.block), F.min(leading_key), F.max(leading_key)
        blocks, min_key, max_key = rows.agg(*agg_exprs).first()
        return self.read(blocks).filter(leading_key.between(min_key, max_key))

    def before(self, batch_id: int, near: DataFrame) -> DataFrame:
        """Like ``near``, but only for earlier batches, excluding any failed attempt at this one."""
        return self.near(near).filter(col(BATCH) < batch_id)

    def current(self, versions: DataFrame | None = None) -> DataFrame:
        """Return the latest row per key, excluding tombstones.

        Reads the whole log by default. If given, ``versions`` must hold every version of its keys.
        """
        versions = self.read() if versions is None else versions
        return latest(versions, self.key, [BATCH]).filter(~self.withdrawn).drop(BATCH)

    def _fold(self, snapshot: StoredTable, through: int) -> None:
        """Compact batches that Spark will not replay. The old snapshot stays valid until commit."""
        batch_ids = range(_get_last_compacted_batch(snapshot) + 1, through + 1)
        block_by_path = {
            path: block
            for path, (batch_id, block) in self._recent().items()
            if batch_id in batch_ids
        }
        blocks = set(block_by_path.values())
        live_rows = snapshot.read(self._schema, blocks=blocks).filter(~self.withdrawn)
        latest_rows = latest(
            live_rows.union(self._read_recent(list(block_by_path))), self.key, [BATCH]
        )
        rows = repartition_by_salted_block(latest_rows, self.block)
        snapshot.stage_blocks(rows, blocks, order=self.key).noting(
            last_batch=through
        ).commit()

    @property
    def _schema(self) -> str:
        return f"{self.columns}, {BATCH} bigint"

    def _folded(self) -> StoredTable:
        return StoredTable.open(self.spark, f"{self.path}/folded")

    def _recent(self) -> dict[str, tuple[int, int]]:
        """Map each partition directory under ``recent`` to its batch id and block."""
        paths = files.matching(
            self.spark, f"{self.path}/recent/turn=*/{BATCH}=*/{BLOCK}=*"
        )
        return {
            path: tuple(map(int, re.findall(r"=(\d+)", path)[-2:])) for path in paths
        }

    def _read_recent(self, paths: Sequence[str]) -> DataFrame:
        if not paths:
            return literal_frame(self.spark, [], self._schema)
        reader = self.spark.read.schema(self._schema).option(
            "basePath", f"{self.path}/recent"
        )
        return reader.parquet(*paths).drop("turn", BLOCK)


def _get_last_compacted_batch(snapshot: StoredTable) -> int:
    return snapshot.notes.get("last_batch", -1)


@dataclass(frozen=True)
class SnapshotTable:
    """A small table that each batch fully rewrites from the previous version."""

    spark: SparkSession
    path: str
    columns: str

    def write(self, rows: DataFrame, batch_id: int) -> DataFrame:
        projected = rows.select(StructType.fromDDL(self.columns).names)
        projected.write.parquet(self._turn(batch_id), mode="overwrite")
        files.touch(self.spark, f"{self._turn(batch_id)}/_AFTER_{batch_id}")
        return self.after(batch_id)

    def after(self, batch_id: int) -> DataFrame:
        """Read the snapshot written by a recent batch. The table is empty before batch 0."""
        if batch_id < 0:
            return literal_frame(self.spark, [], self.columns)
        return self.spark.read.schema(self.columns).parquet(self._turn(batch_id))

    def newest(self) -> DataFrame:
        markers = files.matching(self.spark, f"{self.path}/turn=*/_AFTER_*")
        return self.after(
            max((int(path.rpartition("_")[2]) for path in markers), default=-1)
        )

    def _turn(self, batch_id: int) -> str:
        return f"{self.path}/turn={batch_id % _SNAPSHOT_SLOTS}"
