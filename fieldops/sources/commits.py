"""Parquet tables with atomic commits: rows are staged alongside the live data, then committed.

    TABLE/rows/slot=0/block=3/part-*.parquet
    TABLE/commits/7.json

The latest commit maps each live block to a slot. New rows are written to an unreferenced slot and
become visible when the next commit file is created. Readers therefore see a consistent snapshot
even if a writer fails, and a read that starts before a commit can finish after it. Later writes
reuse superseded slots, so there are at most three. Concurrent writers are not supported.

Besides ``rows``, a table may have other sections for metadata that must be committed with the data.
"""

import json
from bisect import bisect_left
from collections.abc import Collection, Container, Iterable, Mapping
from dataclasses import dataclass, field, replace
from itertools import count
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when
from pyspark.sql.types import StructType

from fieldops.sources import files
from fieldops.sources.blocks import BLOCK
from fieldops.sources.literals import literal_frame

ROWS = "rows"


@dataclass(frozen=True)
class StoredTable:
    """A snapshot of a table at one commit, plus any staged changes."""

    spark: SparkSession
    path: str
    number: int = 0
    slots: Mapping[str, Mapping[str, int]] = field(default_factory=dict)
    notes: Mapping[str, object] = field(default_factory=dict)
    staged: frozenset[str] = frozenset()

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> Self:
        """Load the latest snapshot. Commits are sequential from 1, so no file listing is needed."""
        table = cls(spark, path)

        def is_missing(version: int) -> bool:
            return not files.exists(spark, table._commit_file(version))

        upper_bound = next(2**power for power in count() if is_missing(2**power))
        latest_version = (
            bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_missing
            )
            - 1
        )
        if not latest_version:
            return table
        return cls(
            spark,
            path,
            **json.loads(files.read_bytes(spark, table._commit_file(latest_version))),
        )

    @property
    def exists(self) -> bool:
        return self.number > 0

    def folders(
        self, section: str = ROWS, blocks: Container[int] | None = None
    ) -> list[str]:
        return [
            f"{self.path}/{section}/slot={slot}/{BLOCK}={block}"
            for block, slot in self.slots.get(section, {}).items()
            if blocks is None or int(block) in blocks
        ]

    def read(
        self,
        schema: StructType | str,
        section: str = ROWS,
        blocks: Container[int] | None = None,
    ) -> DataFrame:
        """Read a section, optionally pruned to ``blocks``. Files in other blocks are not listed."""
        if folders := self.folders(section, blocks):
            return self.spark.read.schema(schema).parquet(*folders)
        return literal_frame(self.spark, [], schema)

    def stage(self, df: DataFrame, section: str = ROWS) -> Self:
        """Stage a full overwrite of a section. Without a block column, all rows go to block 0."""
        self._check_unstaged(section)
        used_slots = set(self.slots.get(section, {}).values())
        slot = next(slot for slot in count() if slot not in used_slots)
        folder = f"{self.path}/{section}/slot={slot}"
        blocks = []
        if BLOCK in df.columns:
            writer = df.write.option("partitionOverwriteMode", "static")
            writer.parquet(folder, mode="overwrite", partitionBy=BLOCK)
            block_paths = files.matching(self.spark, f"{folder}/{BLOCK}=*")
            blocks = [path.rpartition("=")[2] for path in block_paths]
        if not blocks:
            # An unpartitioned write creates a file even with no rows, so SQL can infer the schema.
            df.drop(BLOCK).write.parquet(f"{folder}/{BLOCK}=0", mode="overwrite")
        return self._with(section, dict.fromkeys(blocks or ["0"], slot))

    def stage_blocks(
        self,
        df: DataFrame,
        blocks: Collection[int],
        section: str = ROWS,
        order: Iterable = (),
    ) -> Self:
        """Stage an overwrite of ``blocks`` only. ``df`` must have rows in exactly those blocks."""
        self._check_unstaged(section)
        live_slots = self.slots.get(section, {})
        primary_slot, alternate_slot, *_ = dict.fromkeys(
            [*sorted(live_slots.values()), 0, 1]
        )
        new_slots = {
            str(block): (
                alternate_slot
                if live_slots.get(str(block)) == primary_slot
                else primary_slot
            )
            for block in blocks
        }
        alternate_blocks = [
            int(block) for block, slot in new_slots.items() if slot == alternate_slot
        ]
        slot = when(col(BLOCK).isin(alternate_blocks), alternate_slot).otherwise(
            primary_slot
        )
        if new_slots:
            df = df.withColumn("slot", slot).sortWithinPartitions("slot", BLOCK, *order)
            writer = df.write.option("partitionOverwriteMode", "dynamic")
            writer.parquet(
                f"{self.path}/{section}", mode="overwrite", partitionBy=["slot", BLOCK]
            )
        return self._with(section, {**live_slots, **new_slots})

    def afresh(self) -> Self:
        """Return a copy with only the staged sections and no notes."""
        return replace(
            self, slots={name: self.slots[name] for name in self.staged}, notes={}
        )

    def noting(self, **notes: object) -> Self:
        return replace(self, notes={**self.notes, **notes})

    def commit(self) -> Self:
        """Atomically commit all staged changes."""
        version = self.number + 1
        manifest = {"number": version, "slots": self.slots, "notes": self.notes}
        files.write_bytes(
            self.spark, self._commit_file(version), json.dumps(manifest).encode()
        )
        return type(self)(self.spark, self.path, **manifest)

    def _commit_file(self, version: int) -> str:
        return f"{self.path}/commits/{version}.json"

    def _check_unstaged(self, section: str) -> None:
        if section in self.staged:
            raise RuntimeError(
                f"Commit {self.path} before staging its {section} again."
            )

    def _with(self, section: str, slots: Mapping[str, int]) -> Self:
        return replace(
            self, slots={**self.slots, section: slots}, staged=self.staged | {section}
        )
