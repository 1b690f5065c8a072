"""Test that skew-aware joins and windows match Spark's built-ins and spread hot keys across tasks."""

from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    lag,
    row_number,
    spark_partition_id,
    when,
)

from fieldops.operators import skew
from fieldops.operators.joins import look_up
from fieldops.operators.sequences import OrderedGroups
from tests.support import assert_same_rows, session_settings

ROWS = 6000


@pytest.fixture
def rows(spark, as_if_large):
    """Yield skewed rows: a third with key 0, a third with a null key, and the rest evenly distributed."""
    key = when(col("id") % 3 == 0, 0).when(col("id") % 3 == 1, col("id") % 700)
    fixed_partitions_conf = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.shuffle.partitions": "16",
    }
    with session_settings(spark, fixed_partitions_conf):
        yield spark.range(ROWS).withColumns({"key": key, "day": F.hash("id") % 3})


def get_max_partition_share(df) -> float:
    """Return the size of the largest partition as a fraction of ``ROWS``."""
    partition_sizes = Counter(
        row.task for row in df.withColumn("task", spark_partition_id()).collect()
    )
    return max(partition_sizes.values()) / ROWS


@pytest.mark.parametrize("how", ["left", "inner", "semi", "anti"])
def test_look_up_matches_standard_join(spark, rows, how):
    lookup_df = spark.range(500).select(
        col("id").alias("key"), (col("id") * 2).alias("value")
    )
    assert_same_rows(
        look_up(rows, lookup_df, ["key"], ["id"], how), rows.join(lookup_df, "key", how)
    )


def test_look_up_spreads_hot_and_null_keys_across_partitions(spark, rows):
    lookup_df = spark.range(500).toDF("key")
    assert get_max_partition_share(rows.join(lookup_df, "key", "left")) > 1 / 3
    assert get_max_partition_share(look_up(rows, lookup_df, ["key"], ["id"])) < 1 / 8


def test_look_up_rejects_mismatched_join_key_types(spark, rows):
    lookup_df = spark.range(5).select(col("id").cast("int").alias("key"))
    with pytest.raises(TypeError, match="key"):
        look_up(rows, lookup_df, ["key"], ["id"])


def test_ordered_groups_match_standard_window_and_split_hot_keys(rows):
    is_even = col("id") % 2 == 0
    window = Window.partitionBy("key").orderBy("day", "id")
    expected_df = rows.select(
        "id",
        row_number().over(window),
        count_if(is_even).over(window),
        lag("id").over(window),
    )
    actual_df = (
        OrderedGroups.of(rows, ["key"], ["day", "id"])
        .with_count("number")
        .with_count("evens", where=is_even)
        .with_previous("previous", "id")
        .rows.select("id", "number", "evens", col("previous.id").alias("previous_id"))
    )
    assert_same_rows(actual_df, expected_df)
    assert get_max_partition_share(actual_df) < 1 / 8


def test_salt_counts_are_bounded_and_assigned_only_to_hot_keys(rows, monkeypatch):
    monkeypatch.setattr(skew, "MAX_PROBED_ROWS", 120)
    salt_counts = skew.estimate_salt_counts(rows, ["key"], ["id"])
    expected_count = 120 / skew.SAMPLED_ROWS_PER_SALT / 3
    assert list(salt_counts.values()) == [pytest.approx(expected_count, rel=0.5)] * 2
