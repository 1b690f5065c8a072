from datetime import datetime
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import assert_true, col, isnull

from fieldops import catalog
from fieldops.plans import cleaning, fact_builds, incremental, loads, views
from fieldops.sources import scratch
from fieldops.sources.literals import literal_frame
from fieldops.sources.schemas import STAR
from fieldops.sources.scratch import materialize, release, create_scratch_folder
from fieldops.sources.tables import Tables
from fieldops.warehouse import VIEWS, SchemaMismatch, Warehouse
from tests.brute_force import read_deduplicated
from tests.support import assert_same_rows, write_table, write_tables

ORDER_TOTALS_SQL = """
    SELECT (SELECT sum(total_orders) FROM vw_sla_compliance),
           (SELECT sum(monthly_orders) FROM vw_monthly_order_trend),
           (SELECT count(*) FROM fact_orders)
"""


def delivery(folder: Path, orders: int) -> str:
    return write_tables(
        folder, fact_orders=[{"order_id": f"ORD{n}"} for n in range(orders)]
    )


def inject_invalid_exchanges(location: str) -> str:
    table = pa.table({"exchange_id": [1], "region": ["Wales"], "City": ["x"]})
    pq.write_table(table, f"{location}/dim_exchanges.parquet")
    return location


def test_load_preserves_source_data_and_overwrites_previous_load(
    spark, tmp_path, messy
):
    warehouse_path = str(tmp_path / "warehouse")
    loads.load_star_schema(spark, delivery(tmp_path / "old", orders=3), warehouse_path)
    loads.load_star_schema(spark, messy, warehouse_path)
    for name in STAR:
        stored, source = (
            pq.read_table(*Tables(spark, location).folders(name), partitioning=None)
            for location in (warehouse_path, messy)
        )
        assert stored.schema.equals(source.schema)
        assert_same_rows(stored, source)


def test_read_skips_deduplication_after_deduplicated_load_until_files_change(
    spark, tmp_path, messy
):
    warehouse = Warehouse.load(Tables(spark, messy), str(tmp_path), True)
    table = "fact_orders"
    deduplicated_rows = [
        tuple(order.values()) for order in read_deduplicated(messy, table)
    ]
    assert warehouse.read_once(table).sameSemantics(warehouse.read(table))
    assert_same_rows(warehouse.read_once(table), deduplicated_rows)

    write_table(
        Path(*warehouse.folders(table)) / "added.parquet", table, deduplicated_rows[:5]
    )
    assert_same_rows(warehouse.read_once(table), deduplicated_rows)


def test_detects_replaced_file_with_same_name_and_size(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    table = "fact_orders"
    staged = warehouse.stored(table).stage(literal_frame(spark, [], STAR[table]))
    file = Path(*staged.folders()) / "orders.parquet"

    def write_orders(*numbers: int) -> int:
        order_ids = pa.table({"order_id": [f"ORD{number}" for number in numbers]})
        pq.write_table(order_ids, file, compression="none", use_dictionary=False)
        return file.stat().st_size

    original_size = write_orders(1, 2, 3)
    warehouse.commit(table, staged, free_of_copies=True)

    assert write_orders(1, 3, 3) == original_size
    assert warehouse.read_once(table).count() == 2


def test_failed_load_preserves_existing_table(spark, tmp_path):
    warehouse = Warehouse(spark, delivery(tmp_path, orders=2))
    new_df = (
        Tables(spark, delivery(tmp_path / "new", orders=9))
        .read("fact_orders")
        .repartition(3)
    )
    failing_df = new_df.filter(isnull(assert_true(col("order_id") != "ORD8")))
    for previous_count in (2, 9):
        with pytest.raises(Exception, match="is not true"):
            warehouse.store("fact_orders", new_df.union(failing_df))
        assert warehouse.read("fact_orders").count() == previous_count
        assert warehouse.store("fact_orders", new_df).count() == 9


def test_superseded_and_rejected_versions_are_cleaned_up(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    for row_count in range(1, 6):
        previous_df = warehouse.store("numbers", spark.range(row_count))
    warehouse.store("numbers", spark.range(6))
    assert previous_df.count() == 5
    assert len(list(tmp_path.rglob("block=*"))) == 2

    assert not warehouse.offer(
        "numbers", spark.range(7), lambda staged_df: staged_df.count() < 7
    )
    assert warehouse.read("numbers").count() == 6
    assert len(list(tmp_path.rglob("block=*"))) == 1


def test_conflicting_commit_is_rejected(spark, tmp_path):
    table = Warehouse(spark, str(tmp_path)).stored("numbers")
    table.commit()
    with pytest.raises(FileExistsError, match="another writer"):
        table.commit()


@pytest.mark.parametrize("name", VIEWS)
def test_sql_view_matches_dataframe_implementation(spark, messy, name):
    warehouse = Warehouse(spark, messy)
    view = VIEWS[name]
    sql_df = spark.sql(catalog.build_view_sql(warehouse, view.statement, view.sources))
    assert sql_df.dtypes == warehouse.publish(name).dtypes
    assert_same_rows(sql_df, warehouse.publish(name))


def test_catalog_views_reflect_reloads_from_another_session(spark, tmp_path):
    warehouse_path = delivery(tmp_path / "warehouse", orders=2)
    publisher = spark.newSession()
    loader = spark.newSession()
    total_sql = "SELECT sum(total_orders) FROM vw_sla_compliance"
    for orders in (5, 3):
        views.register_views(publisher, warehouse_path)
        assert publisher.sql(total_sql).first()[0] != orders
        loads.load_star_schema(
            loader, delivery(tmp_path / str(orders), orders), warehouse_path
        )
        assert (
            publisher.sql(total_sql).first()[0]
            == loader.sql(total_sql).first()[0]
            == orders
        )


def test_table_sql_skips_slot_being_overwritten(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    orders_df = Tables(spark, delivery(tmp_path / "source", orders=4)).read(
        "fact_orders"
    )
    warehouse.store("fact_orders", orders_df)
    (superseded_folder,) = warehouse.folders("fact_orders")
    warehouse.store("fact_orders", orders_df.limit(3))
    for file in Path(superseded_folder).glob("part-*"):
        file.write_bytes(b"half written")

    assert spark.sql(catalog.build_table_sql(warehouse, "fact_orders")).count() == 3


def test_sql_over_source_files_ignores_staged_rows_until_commit(spark, tmp_path):
    source_rows = [("ORD1",), ("ORD1",), (None,), ("",)]
    orders = [{"order_id": key} for (key,) in source_rows]
    warehouse = Warehouse(
        spark, write_tables(tmp_path / "slot=0" / "a b", fact_orders=orders)
    )
    order_ids_sql = (
        f"SELECT order_id FROM ({catalog.build_table_sql(warehouse, 'fact_orders')})"
    )

    def make_blocks_df(*rows: tuple):
        return literal_frame(spark, rows, "order_id string, block int")

    staged = warehouse.stored("fact_orders").stage(
        make_blocks_df(("A", 1), ("B", 11), (None, 11))
    )
    assert_same_rows(spark.sql(order_ids_sql), source_rows)

    staged = staged.commit().stage_blocks(make_blocks_df(("C", 1)), [1])
    assert_same_rows(spark.sql(order_ids_sql), [("A",), ("B",), (None,)])

    staged.commit()
    assert_same_rows(spark.sql(order_ids_sql), [("C",), ("B",), (None,)])


def test_view_over_source_files_reflects_first_overwrite(spark, tmp_path):
    warehouse = Warehouse(spark, delivery(tmp_path / "warehouse", orders=2))
    warehouse.publish("vw_sla_compliance")
    warehouse.store("fact_orders", warehouse.read("fact_orders").limit(1))
    assert spark.table("vw_sla_compliance").first().total_orders == 1


def test_views_reflect_reload_and_are_restored_in_new_session(spark, tmp_path):
    warehouse_path = str(tmp_path / "warehouse")
    loads.refresh_and_report(
        spark, delivery(tmp_path / "first", orders=2), warehouse_path
    )
    assert_same_rows(spark.sql(ORDER_TOTALS_SQL), [(2, 2, 2)])

    loads.load_star_schema(
        spark, delivery(tmp_path / "second", orders=5), warehouse_path
    )
    assert_same_rows(spark.sql(ORDER_TOTALS_SQL), [(5, 5, 5)])

    new_session = Warehouse.open(spark.newSession(), warehouse_path).spark
    assert all(map(new_session.catalog.tableExists, [*STAR, *VIEWS]))
    assert_same_rows(new_session.sql(ORDER_TOTALS_SQL), [(5, 5, 5)])


def test_materialized_views_are_registered_in_catalog_and_refresh_on_rerun(
    spark, tmp_path
):
    spark.sql(f"CREATE DATABASE dashboards LOCATION '{tmp_path / 'database'}'")
    for orders in (2, 3):
        location = delivery(tmp_path / f"load{orders}", orders)
        views.materialize_views(
            spark, location, str(tmp_path / "extracts"), "dashboards"
        )
        for session in (spark, spark.newSession()):
            assert (
                session.table("dashboards.vw_sla_compliance").first().total_orders
                == orders
            )


def test_schema_mismatch_leaves_warehouse_unchanged(spark, tmp_path):
    warehouse_path = delivery(tmp_path / "warehouse", orders=2)
    invalid_source = inject_invalid_exchanges(delivery(tmp_path / "faulty", orders=9))
    with pytest.raises(SchemaMismatch, match="dim_exchanges.exchange_id is bigint"):
        loads.load_star_schema(spark, invalid_source, warehouse_path)
    with pytest.raises(SchemaMismatch, match="lacks dim_date"):
        loads.load_star_schema(spark, str(tmp_path / "nowhere"), warehouse_path)
    assert Tables(spark, warehouse_path).read("fact_orders").count() == 2


def test_load_rejects_same_source_and_destination(spark, tmp_path):
    source = delivery(tmp_path, orders=1)
    with pytest.raises(ValueError, match="both the source and the destination"):
        loads.load_star_schema(spark, source, f"file:{source}/")


def test_conforming_tables_have_51_valid_columns(spark, small_sample):
    columns_df = loads.schema_columns(spark, small_sample)
    assert [row.is_valid for row in columns_df.collect()] == [True] * 51


def test_schema_columns_reports_mistyped_extra_and_missing_columns(spark, tmp_path):
    columns_df = loads.schema_columns(
        spark, inject_invalid_exchanges(str(tmp_path)), "dim_exchanges"
    )
    assert_same_rows(
        columns_df.drop("table_name"),
        [
            ("exchange_id", 1, "bigint", "string", False),
            ("region", 2, "string", "string", True),
            ("City", 3, "string", None, False),
            ("exchange_name", None, None, "string", False),
            ("city", None, None, "string", False),
        ],
    )


def test_schema_columns_handles_interrupted_load(spark, tmp_path):
    (tmp_path / "dim_date.parquet").mkdir()
    columns_df = loads.schema_columns(spark, str(tmp_path))
    assert_same_rows(columns_df.select("data_type", "is_valid"), [(None, False)] * 51)


def test_extend_calendar_is_idempotent(spark, tmp_path):
    source = write_tables(
        tmp_path / "source", order_feed=[{"changed_at": datetime(2028, 2, 1)}]
    )
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    for _ in range(2):
        assert (
            loads.extend_calendar(spark, source, warehouse.location).count()
            == 365 + 365 + 366
        )
    calendar_df = warehouse.read("dim_date")
    assert (
        calendar_df.count()
        == calendar_df.select("date_id").distinct().count()
        == 731 + 1096
    )


def test_scratch_folders_are_unique_and_on_shared_storage(spark):
    first = create_scratch_folder(spark)
    second = create_scratch_folder(spark)
    assert first != second
    assert first.startswith(spark.conf.get("spark.checkpoint.dir", "file:"))


def test_release_deletes_only_materialized_results(spark, messy):
    source_df = Tables(spark, messy).read("dim_date")
    materialized_df = materialize(source_df)
    files = [
        Path(urlparse(df.inputFiles()[0]).path) for df in (source_df, materialized_df)
    ]
    release(source_df, materialized_df, materialized_df)
    assert [file.exists() for file in files] == [True, False]


@pytest.mark.parametrize(
    "job",
    [
        incremental.apply_feeds_to_warehouse,
        incremental.refresh_order_trend_incrementally,
        fact_builds.build_fact_engineer_visits,
        cleaning.clean_star_schema,
    ],
)
def test_nightly_job_cleans_up_scratch_folders(
    spark, messy, tmp_path, monkeypatch, job
):
    monkeypatch.setattr(scratch, "shared_root", lambda _: str(tmp_path / "shared"))
    result_df = job(spark.newSession(), messy, str(tmp_path / "warehouse"))
    assert not list((tmp_path / "shared").iterdir())
    assert result_df.collect()


def test_scratch_folder_requires_shared_storage_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_folder(SimpleNamespace(conf={}, sparkContext=context))
