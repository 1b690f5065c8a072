"""Access to a folder of Parquet tables: raw data from the source systems, or a loaded warehouse."""

from collections.abc import Sequence
from functools import cached_property

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, xxhash64

from fieldops.sources import files
from fieldops.sources.commits import StoredTable
from fieldops.sources.schemas import SCHEMAS, get_primary_key

ROW_INDEX = "row_index"


class Tables:
    """Reads tables by name from a location.

    ``NAME`` resolves to ``NAME.table`` if a job has committed it, and otherwise to
    ``NAME.parquet``, a raw source file or folder of files.
    """

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = str(location).rstrip("/")

    @cached_property
    def qualified_location(self) -> str:
        """The location as a normalized, fully qualified path."""
        return files.qualify_path(self.spark, self.location)

    def path(self, name: str) -> str:
        """Return the path of the table's raw source data."""
        return f"{self.location}/{name}.parquet"

    def stored(self, name: str) -> StoredTable:
        return StoredTable.open(self.spark, f"{self.location}/{name}.table")

    def folders(self, name: str) -> list[str]:
        """Return the table's current data paths, which any Parquet reader can load."""
        return self.stored(name).folders() or [self.path(name)]

    def has(self, name: str) -> bool:
        return self.stored(name).exists or files.exists(self.spark, self.path(name))

    def read(self, name: str, *columns: str) -> DataFrame:
        """Read the table, including duplicates, using its declared schema if it has one."""
        df = self._scan(name, self.folders(name))
        return df.select(
            *(columns or (SCHEMAS[name].names if name in SCHEMAS else "*"))
        )

    def read_once(self, name: str, *columns: str) -> DataFrame:
        """Read deduplicated rows with the primary key and ``columns``, or all columns by default.

        Rows with the same key are exact duplicates, so a plain ``distinct`` is enough. Partial
        aggregation collapses duplicates before the shuffle, and predicate pushdown still applies.
        The shuffle is skipped if the table's files match those committed as deduplicated.
        """
        table = self.stored(name)
        folders = table.folders() or [self.path(name)]
        selected_cols = (
            [get_primary_key(name), *columns] if columns else SCHEMAS[name].names
        )
        df = self._scan(name, folders).select(selected_cols)
        dedup_signature = table.notes.get("files_free_of_copies")
        return (
            df
            if dedup_signature and dedup_signature == self.signature(folders)
            else df.distinct()
        )

    def read_indexed(self, name: str) -> DataFrame:
        """Read the table with each row's index in its file, to distinguish exact duplicates."""
        df = self._scan(name, self.folders(name))
        return df.select(*SCHEMAS[name].names, f"_metadata.{ROW_INDEX}")

    def read_stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Read the table as a stream of existing and newly arriving files."""
        # By default Spark silently skips files over a week older than the newest it has seen.
        reader = self.spark.readStream.schema(SCHEMAS[name]).option(
            "maxFileAge", "36500d"
        )
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        # A file stream requires a folder or a glob pattern; a glob also matches a single file.
        return reader.parquet(f"{self.location}/{{{name}.parquet}}").select(
            SCHEMAS[name].names
        )

    def stored_types(self, name: str) -> dict[str, str]:
        """Return the column names and types in the files, or an empty dict if there are none."""
        try:
            return dict(self.spark.read.parquet(*self.folders(name)).dtypes)
        except AnalysisException as error:
            if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
                return {}
            raise

    def signature(self, folders: Sequence[str]) -> str:
        """Hash the folders' file names, sizes and modification times without opening the files."""
        files_df = self.spark.read.format("binaryFile").load(list(folders))
        file_hash = xxhash64("_metadata.file_name", "length", "modificationTime")
        return str(files_df.agg(bit_xor(file_hash)).first()[0])

    def _scan(self, name: str, folders: Sequence[str]) -> DataFrame:
        reader = (
            self.spark.read.schema(SCHEMAS[name])
            if name in SCHEMAS
            else self.spark.read
        )
        return reader.parquet(*folders)
