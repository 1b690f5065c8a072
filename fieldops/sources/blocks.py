"""Partitioning of incrementally updated tables into blocks, so that updates rewrite few folders."""

from collections import Counter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, datediff, greatest, least, lit, pmod

from fieldops.functions import ColumnOrName, to_column, integer_divide

BLOCK = "block"
MAX_BLOCKS = 4096
NUMBERS_PER_BLOCK = 1_000_000
_FIRST_WEEK = "2000-01-03"
_SALTS_PER_BLOCK = 32


def number_block(number: ColumnOrName, block_size: int = NUMBERS_PER_BLOCK) -> Column:
    """Assign block IDs by numeric range. Most updates affect recent numbers, so few blocks."""
    range_index = coalesce(integer_divide(number, block_size), lit(0))
    return pmod(range_index, MAX_BLOCKS).cast("int")


def week_block(timestamp: ColumnOrName) -> Column:
    """Assign chronological block IDs by week, clamping times outside roughly 2000 to 2077."""
    week_index = integer_divide(
        datediff(to_column(timestamp).cast("date"), lit(_FIRST_WEEK)), 7
    )
    return least(greatest(week_index, lit(0)), lit(MAX_BLOCKS - 1)).cast("int")


def repartition_by_salted_block(df: DataFrame, block: Column) -> DataFrame:
    """Add the block column and repartition by block and salt to write few files per block.

    Salting guards against skew, since one block may hold all rows. AQE coalesces small partitions
    and splits large ones further.
    """
    salt = pmod(F.hash(*df.columns), _SALTS_PER_BLOCK)
    salted_df = df.withColumns({BLOCK: block, "_piece": salt})
    return salted_df.hint("rebalance", BLOCK, "_piece").drop("_piece")


def rebalance_by_block(df: DataFrame, block: Column) -> DataFrame:
    """Add the block column and rebalance to one file per block, unless Spark finds it too large.

    This is the unsalted variant of ``repartition_by_salted_block``, for many small blocks.
    """
    return df.withColumn(BLOCK, block).hint("rebalance", BLOCK)


def count_rows_by_block(df: DataFrame, block: Column) -> Counter[int]:
    """Count the rows in each block."""
    return Counter(dict(df.groupBy(block).count().collect()))


def collect_block_ids(df: DataFrame, block: Column) -> list[int]:
    """Collect the distinct block IDs to the driver. There are at most ``MAX_BLOCKS``."""
    return [block_id for (block_id,) in df.select(block).distinct().collect()]
