"""Synthetic text and small corpus DataFrames for the tests."""

import random
import tracemalloc
from collections.abc import Callable, Iterable
from functools import cache

import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from fieldops.llm import arrays
from fieldops.sources.literals import literal_frame

# Names that might collide with operators' internal columns, plus two that need quoting.
CLASHING_NAMES = (
    """_result _key _copy _id _version _ends _rank _slot _shard _salt row owner version
    digest group draw shard count length payload serial others a.b c`d""".split()
)


@cache
def _vocabulary() -> list[str]:
    rng = random.Random(0)
    syllables = "ka lo mi nu pe ra so ti vu wä xé zo an el ir".split()
    return ["".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(5000)]


def generate_prose(seed: object, num_words: int) -> str:
    """Generate ``num_words`` synthetic words. Texts from different seeds share no passages."""
    return " ".join(random.Random(str(seed)).choices(_vocabulary(), k=num_words))


def edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return null, empty, blank, non-ASCII and very long texts, and null, negative and duplicate ids."""
    return [
        (1, None),
        (2, ""),
        (3, " \t\r\n "),
        (4, "One"),
        (5, "Ünïcödé İß 漢字かな 🙂\x00 é x\x1cy <|endoftext|> it's 1,234.50!"),
        (6, "  two  spaces,\ttabs.\r\nAnd lines...\n\n"),
        (7, generate_prose("long", 60_000)),
        (8, "x" * 30_000),
        (-9, generate_prose("twice", 70)),
        (-9, generate_prose("twice", 70)),
        (10, generate_prose("same id", 30)),
        (10, generate_prose("other text", 30)),
        (None, generate_prose("no id", 30)),
        (None, None),
    ]


def documents(
    spark: SparkSession, rows: Iterable[tuple], partitions: int = 3
) -> DataFrame:
    return literal_frame(spark, rows, "doc_id bigint, text string").coalesce(partitions)


def pages(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return literal_frame(
        spark, rows, "page_id bigint, url string, html string"
    ).coalesce(3)


def with_clashing_columns(df: DataFrame, *output_cols: str) -> DataFrame:
    """Add string columns whose names collide with internal columns and ``output_cols``."""
    return df.select(
        "*", *(lit("mine").alias(name) for name in {*CLASHING_NAMES, *output_cols})
    )


def assert_clashing_columns_intact(rows: list) -> None:
    assert rows and all(row[name] == "mine" for row in rows for name in CLASHING_NAMES)


def run_with_window_size(window_size: int, func: Callable[[], object]) -> object:
    """Return the result of ``func`` with texts hashed ``window_size`` items at a time."""
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(arrays, "WINDOW", window_size)
        return func()


def measure_peak_bytes(func: Callable[[], object]) -> int:
    """Return the peak memory, in bytes, allocated by Python and numpy while ``func`` runs."""
    arrays.character_kinds()
    tracemalloc.start()
    try:
        func()
        return tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
