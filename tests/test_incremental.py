from datetime import date, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import lit

from fieldops import upkeep
from fieldops.operators import joins
from fieldops.plans import loads
from fieldops.plans.incremental import (
    apply_feeds_to_warehouse,
    merge_order_feed,
    refresh_order_trend_incrementally,
)
from fieldops.sources.schemas import FEEDS
from fieldops.sources.tables import Tables
from fieldops.warehouse import Warehouse
from tests.brute_force import (
    assert_matches_reference,
    star_after_feeds,
    stream_land_visits,
)
from tests.support import (
    assert_matches_reference_sql,
    assert_same_rows,
    read_records,
    session_settings,
    write_table,
    write_tables,
)

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def write_feeds(folder: Path, **feeds: list[dict]) -> str:
    for name, rows in feeds.items():
        write_table(folder / f"{name}.parquet", name, rows)
    return str(folder)


def write_order_feed(folder: Path, feed: list[dict]) -> str:
    return write_feeds(folder, order_feed=feed)


@pytest.mark.parametrize(
    ("job", "written"),
    [
        (merge_order_feed, {"rows": 100, "ledger": 1}),
        (refresh_order_trend_incrementally, {"rows": 2, "moved": 1}),
    ],
)
def test_single_message_rewrites_at_most_its_partition_once(
    spark, tmp_path, job, written
):
    orders = [
        {"order_id": f"ORD{n:06}", "order_date_id": 20240101} for n in range(1, 2000)
    ]
    change = {
        "changed_at": datetime(2026, 1, 1),
        "order_date": date(2025, 5, 5),
        "message_id": 1,
    }
    warehouse = tmp_path / "warehouse"
    job(
        spark,
        write_tables(tmp_path / "load", fact_orders=orders),
        str(warehouse),
        block_width=100,
    )
    existing_files = set(warehouse.rglob("part-*"))

    job(
        spark,
        write_order_feed(tmp_path / "inbox", [change | {"order_id": "ORD000777"}]),
        str(warehouse),
    )

    row_counts = dict.fromkeys(written, 0)
    for file in set(warehouse.rglob("part-*")) - existing_files:
        row_counts[file.parents[2].name] += pq.read_metadata(file).num_rows
    assert row_counts == written


def test_order_trend_resets_after_each_full_load(spark, tmp_path, messy, small_sample):
    warehouse = str(tmp_path / "warehouse")
    job = refresh_order_trend_incrementally
    for run_index, source in enumerate([messy, small_sample]):
        loads.load_star_schema(spark, source, warehouse)
        feed_location = write_order_feed(
            tmp_path / str(run_index), read_records(source, "order_feed")
        )
        assert_matches_reference_sql(job, job(spark, feed_location, warehouse), source)


def test_order_trend_initialized_after_merge_uses_originally_loaded_orders(
    spark, tmp_path, messy
):
    warehouse = str(tmp_path / "warehouse")
    job = refresh_order_trend_incrementally
    merge_order_feed(spark, messy, warehouse)
    feed_location = write_order_feed(
        tmp_path / "inbox", read_records(messy, "order_feed")[::3]
    )
    assert_matches_reference_sql(job, job(spark, feed_location, warehouse), messy)


def test_out_of_order_nightly_batches_produce_same_tables(spark, tmp_path, messy):
    warehouse = Warehouse.load(Tables(spark, messy), str(tmp_path / "warehouse"))
    feeds = {
        name: sorted(
            read_records(messy, name), key=lambda row: next(iter(row.values()))
        )
        for name in FEEDS
    }
    later_batch = {name: rows[len(rows) // 2 :] for name, rows in feeds.items()}
    earlier_batch = {name: rows[: len(rows) * 3 // 5] for name, rows in feeds.items()}

    for run_index, batch in enumerate([later_batch, earlier_batch]):
        feed_location = write_feeds(tmp_path / str(run_index), **batch)
        report_df = apply_feeds_to_warehouse(spark, feed_location, warehouse.location)

    assert_matches_reference(apply_feeds_to_warehouse, report_df, messy)
    expected = star_after_feeds(messy)
    for fact, rows in expected.items():
        assert_same_rows(
            warehouse.read(fact), [row.values() for row, _ in rows.values()]
        )
    invalid_rows = [
        (row[0], row[2]) for row in stream_land_visits(messy) if row[2] != "accepted"
    ]
    assert_same_rows(
        warehouse.read("visit_quarantine", "message_id", "verdict"), invalid_rows
    )
    total_visits = spark.sql(
        "SELECT sum(total_visits) FROM vw_engineer_visit_performance"
    ).first()[0]
    assert total_visits == len(expected["fact_engineer_visits"])
    assert all(
        row.is_valid
        for row in loads.schema_columns(spark, warehouse.location).collect()
    )


def test_late_ticket_reclassifies_customers_first_ticket_as_repeat(spark, tmp_path):
    def make_ticket(ticket_no: int, customer_id: str) -> dict:
        return {"ticket_no": ticket_no, "customer_id": customer_id, "seen_before": True}

    initial_source = write_tables(
        tmp_path / "first",
        fact_fault_tickets=[{"ticket_id": "TCK000900", "customer_id": "OLD"}],
        ticket_feed=[
            make_ticket(5, "OLD"),
            make_ticket(70_000, "NEW"),
            make_ticket(8, "ONCE"),
        ],
    )
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    for source in initial_source, write_feeds(
        tmp_path / "second", ticket_feed=[make_ticket(6, "NEW")]
    ):
        apply_feeds_to_warehouse(spark, source, warehouse.location)

    repeats_df = warehouse.read("fact_fault_tickets").filter("repeat_fault")
    assert_same_rows(repeats_df.select("ticket_id"), [("TCK000005",), ("TCK070000",)])


def count_files_per_partition(warehouse: Warehouse, table_name: str) -> list[int]:
    return [
        len(list(Path(folder).glob("part-*")))
        for folder in warehouse.folders(table_name)
    ]


def test_nightly_run_does_not_broadcast_large_feed_ids(
    spark, messy, monkeypatch, capsys
):
    original_parquet = DataFrameWriter.parquet

    def explain_and_write(writer: DataFrameWriter, *args, **kwargs) -> None:
        writer._df.explain()
        original_parquet(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", explain_and_write)
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", -1, raising=False)

    report_df = apply_feeds_to_warehouse(spark, messy)

    report_df.explain()
    broadcasts = [
        line for line in capsys.readouterr().out.splitlines() if "BroadcastMode" in line
    ]
    assert broadcasts and not [line for line in broadcasts if "string" in line]
    assert_matches_reference(apply_feeds_to_warehouse, report_df, messy)


def test_fact_table_is_written_as_one_file_per_partition(spark, tmp_path):
    orders = [{"order_id": f"ORD{n:06}"} for n in range(1, 500)]
    source = write_tables(tmp_path / "source", fact_orders=orders)
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))

    with session_settings(spark, NO_COALESCE_CONF):
        merge_order_feed(spark, source, warehouse.location, block_width=100)

    assert count_files_per_partition(warehouse, "fact_orders") == [1] * 5


def make_order_messages(*order_ids: str | None, day: int = 1) -> list[dict]:
    change = {"changed_at": datetime(2026, 1, day), "order_date": date(2025, day, 1)}
    return [
        change | {"order_id": key, "message_id": 100 * day + n}
        for n, key in enumerate(order_ids)
    ]


def test_looks_up_only_rows_in_existing_partitions(
    spark, tmp_path, as_if_large, monkeypatch
):
    orders = [{"order_id": f"ORD{n:06}"} for n in range(1, 150)]
    feed = make_order_messages(
        "ORD000007", "ORD000160", *(f"ORD{n:06}" for n in range(200, 260))
    )
    source = write_tables(tmp_path, fact_orders=orders, order_feed=feed)
    original_newer, looked_up_keys = upkeep.newer, []

    def spy_newer(changes_df, existing_df, key, version):
        looked_up_keys.extend(row[key] for row in changes_df.collect())
        return original_newer(changes_df, existing_df, key, version)

    monkeypatch.setattr(upkeep, "newer", spy_newer)

    report_df = apply_feeds_to_warehouse(spark, source, block_width=100)

    assert sorted(looked_up_keys) == ["ORD000007", "ORD000160"]
    assert_matches_reference(apply_feeds_to_warehouse, report_df, source)


def test_unchanged_partitions_are_not_joined_to_ledger(spark, tmp_path, monkeypatch):
    orders = [{"order_id": f"ORD{n:06}"} for n in range(1, 500)]
    source = write_tables(
        tmp_path, fact_orders=orders, order_feed=make_order_messages("ORD000250")
    )
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    merge_order_feed(spark, source, warehouse.location, block_width=100)
    dataframe_cls = type(spark.range(0))
    joined_dfs = []
    original_join = dataframe_cls.join
    monkeypatch.setattr(
        dataframe_cls,
        "join",
        lambda df, *args: joined_dfs.append(df) or original_join(df, *args),
    )

    result_df = upkeep.IncrementalFactTable(warehouse, "fact_orders").rows_with(
        lit(True).alias("fed")
    )

    assert [df.count() for df in joined_dfs] == [100]
    assert_same_rows(result_df.groupBy("fed").count(), [(True, 1), (None, 498)])


@pytest.mark.parametrize(
    ("loaded", "unplaced"),
    [
        ([], []),
        (["ORD000250", "ORD000250"], []),
        (["ORD000250", "ORD000251", "", "odd", None, None], [(2, 0)]),
    ],
)
def test_counts_malformed_and_duplicate_ids_consistently_in_existing_and_new_partitions(
    spark, tmp_path, loaded, unplaced
):
    feed = make_order_messages("ORD000250", "ORD000900", "odd", "", None, day=2) * 2
    orders = [{"order_id": key} for key in loaded]
    initial_source = write_tables(
        tmp_path / "first", fact_orders=orders, order_feed=feed
    )
    stale_source = write_order_feed(
        tmp_path / "second", make_order_messages("ORD000900", "odd", "ORD001500")
    )

    for source in initial_source, stale_source:
        report_df = apply_feeds_to_warehouse(
            spark, source, str(tmp_path / "warehouse"), 100
        )

    # A null id never matches in a join, even against its own ledger entry.
    expected = [(1, 1, 1), (2, 5, 4), *((None, *counts) for counts in unplaced)]
    assert_same_rows(report_df.select("month", "total_rows", "feed_rows"), expected)
