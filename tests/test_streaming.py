"""Test that streams match batch results regardless of arrival order, batch boundaries and restarts."""

import os
from datetime import date, datetime, timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col, isnull

from fieldops.jobs import STREAMS, discover_jobs
from fieldops.sources.commits import StoredTable
from fieldops.sources.literals import literal_frame
from fieldops.sources.schemas import FEEDS, STAR
from fieldops.streaming import tables
from fieldops.streaming.orders import OverdueOrders
from fieldops.streaming.outages import FaultAlerts, OutageSessions
from fieldops.streaming.visits import VisitLanding
from tests.brute_force import assert_matches_reference
from tests.support import assert_same_rows, read_records, write_table


class FileStreamSource:
    """A test streaming source with one directory of incoming Parquet files per feed."""

    def __init__(self, folder: Path):
        self.folder = folder
        self.location = str(folder)
        self.state = str(folder / "state")

    def deliver(self, feed: str, rows: list) -> Path:
        feed_dir = self.folder / f"{feed}.parquet"
        file = feed_dir / f"part-{len(list(feed_dir.glob('*')))}.parquet"
        write_table(file, feed, rows)
        return file


def check_out_of_order_empty_batch_and_restart(
    spark, name: str, tmp_path: Path, messy: str
):
    source = FileStreamSource(tmp_path)
    for table in STAR:
        write_table(tmp_path / f"{table}.parquet", table, read_records(messy, table))

    def write_feed_files(row_slice: slice) -> None:
        for feed in FEEDS:
            source.deliver(feed, read_records(messy, feed)[row_slice])

    class FailBeforeCommitStream(STREAMS[name]):
        def process(self, batch_df, batch_id):
            super().process(batch_df, batch_id)
            if batch_id == 1:
                raise InterruptedError

    write_feed_files(slice(0, None, 3))
    write_feed_files(slice(1, None, 3))
    with pytest.raises(StreamingQueryException, match="InterruptedError"):
        FailBeforeCommitStream(
            spark, source.location, source.state, files_per_batch=1
        ).catch_up()
    write_feed_files(slice(0))
    write_feed_files(slice(2, None, 3))
    result_df = STREAMS[name](
        spark, source.location, source.state, files_per_batch=1
    ).catch_up()

    assert_matches_reference(discover_jobs()[name], result_df, messy)


@pytest.mark.parametrize("name", STREAMS)
class TestEveryStream:
    @pytest.fixture(scope="class")
    @classmethod
    def checks(cls, side_by_side, tmp_path_factory, messy):
        folder = tmp_path_factory.mktemp("streams")

        def check(spark, name: str) -> None:
            check_out_of_order_empty_batch_and_restart(
                spark, name, folder / name, messy
            )

        with pytest.MonkeyPatch.context() as patch:
            patch.setattr(tables, "BATCHES_PER_FOLD", 2)
            return side_by_side(check, large=True)

    def test_matches_batch_result(self, checks, name):
        checks[name].result()


def test_log_compaction_bounds_size_and_recovers_from_interruption(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(tables, "BATCHES_PER_FOLD", 2)
    schema = "key bigint, value bigint"
    partition_expr = (col("key") % 2).cast("int")
    log = tables.BatchLog(
        spark, str(tmp_path), schema, ["key"], partition_expr, isnull("value")
    )

    def write_batch(batch_id: int) -> None:
        """Upsert two keys, insert a new one, and delete the key inserted by the previous batch."""
        rows = [
            (0, batch_id),
            (1, batch_id),
            (100 + batch_id, batch_id),
            (99 + batch_id, None),
        ]
        log.write(literal_frame(spark, rows, schema), batch_id)

    def fail_commit(_: StoredTable) -> None:
        raise InterruptedError

    log_sizes = []
    for batch_id in range(12):
        if batch_id == 4:
            with monkeypatch.context() as patch, pytest.raises(InterruptedError):
                patch.setattr(StoredTable, "commit", fail_commit)
                write_batch(batch_id)
            assert_same_rows(log.current(), [(0, 3), (1, 3), (103, 3)])
            write_batch(batch_id)
        write_batch(batch_id)
        if batch_id in (7, 11):
            log_sizes.append((log.read().count(), len(list(tmp_path.rglob("block=*")))))

    assert_same_rows(log.current(), [(0, 11), (1, 11), (111, 11)])
    assert log_sizes[0] == log_sizes[1]


def test_ongoing_outage_is_extended_without_rereading_tickets(
    spark, tmp_path, monkeypatch
):
    source = FileStreamSource(tmp_path)
    fetched_cell_counts = []
    job = OutageSessions(spark, source.location, source.state)

    def spy_tickets_in(cells_df):
        fetched_cell_counts.append(cells_df.count())
        return OutageSessions._tickets_in(job, cells_df)

    monkeypatch.setattr(job, "_tickets_in", spy_tickets_in)
    for hours in (range(200), range(200, 300)):
        tickets = [
            {"ticket_no": 1 + hour, "exchange_id": "X", "customer_id": f"C{hour % 250}"}
            | {"reported_at": datetime(2026, 1, 1) + timedelta(hours=hour)}
            for hour in hours
        ]
        source.deliver("ticket_feed", tickets)
        outages_df = job.catch_up()

    assert_same_rows(
        outages_df.select("tickets", "customers", "first_ticket_no"), [(300, 250, 1)]
    )
    assert fetched_cell_counts == [0, 0]


def test_ingests_file_with_old_modification_time(spark, tmp_path):
    source = FileStreamSource(tmp_path)
    job = VisitLanding(spark, source.location, source.state)
    source.deliver("visit_feed", [(1, datetime(2026, 3, 1), None)])
    job.catch_up()

    late_file = source.deliver("visit_feed", [(2, datetime(2026, 1, 1), None)])
    os.utime(late_file, (0, 0))

    assert_same_rows(job.catch_up().select("message_id"), [(1,), (2,)])


def test_late_ticket_triggers_alert_across_week_boundary(spark, tmp_path):
    source = FileStreamSource(tmp_path)
    monday = datetime(2026, 1, 5)
    write_table(
        tmp_path / "dim_exchanges.parquet",
        "dim_exchanges",
        [("X", None, "Wales", None)],
    )
    job = FaultAlerts(spark, source.location, source.state)

    def at_minute(minute: int) -> datetime:
        return monday + timedelta(minutes=minute)

    def ingest_tickets(*minutes: int):
        tickets = [
            {
                "ticket_no": 99 + m,
                "exchange_id": "X",
                "customer_id": f"C{m}",
                "reported_at": at_minute(m),
            }
            for m in minutes
        ]
        source.deliver("ticket_feed", tickets)
        return job.catch_up()

    assert_same_rows(ingest_tickets(5, 44), [])
    assert_same_rows(
        ingest_tickets(-15), [("X", at_minute(-15), at_minute(45), "Wales", 3, 3)]
    )


def test_late_ticket_merges_two_outage_sessions(spark, tmp_path):
    source = FileStreamSource(tmp_path)
    job = OutageSessions(spark, source.location, source.state)

    def at_hour(hour: int) -> datetime:
        return datetime(2026, 1, 4, 20) + timedelta(hours=hour)

    def ingest_tickets(hour_by_ticket: dict[int, int]):
        tickets = [
            {
                "ticket_no": n,
                "exchange_id": "X",
                "customer_id": f"C{n % 2}",
                "reported_at": at_hour(h),
            }
            for n, h in hour_by_ticket.items()
        ]
        source.deliver("ticket_feed", tickets)
        return job.catch_up()

    separate_outages_df = ingest_tickets({2: 0, 3: 0, 4: 1, 5: 5, 6: 6, 7: 8})
    assert_same_rows(
        separate_outages_df,
        [
            ("X", at_hour(0), at_hour(1), 3, 2, 2),
            ("X", at_hour(5), at_hour(8), 3, 2, 5),
        ],
    )
    assert_same_rows(ingest_tickets({1: 3}), [("X", at_hour(0), at_hour(8), 7, 2, 1)])


def test_order_becomes_overdue_without_updates_clears_on_close_and_returns_on_reopen(
    spark, tmp_path
):
    source = FileStreamSource(tmp_path)
    job = OverdueOrders(spark, source.location, source.state)

    def ingest_and_get_days_overdue(day: int, order_id: str, status: str) -> dict:
        message = {
            "message_id": day,
            "order_id": order_id,
            "changed_at": datetime(2026, 1, day, 9),
            "order_date": date(2026, 1, 1),
            "status": status,
            "sla_target_days": 2,
        }
        source.deliver("order_feed", [message])
        return {row.order_id: row.days_overdue for row in job.catch_up().collect()}

    assert ingest_and_get_days_overdue(3, "ORD000001", "Pending") == {}
    assert ingest_and_get_days_overdue(4, "ORD000002", "Cancelled") == {"ORD000001": 1}
    assert ingest_and_get_days_overdue(5, "ORD000001", "Completed") == {}
    assert ingest_and_get_days_overdue(9, "ORD000001", "Pending") == {"ORD000001": 6}
