"""Tests for streaming tables: late data, restarts and replayed micro-batches."""

import os
from pathlib import Path

import pytest

from tests.support import (
    row_multiset,
    measure_spark_metrics,
    make_df,
    make_line,
    make_review,
    rows,
    write_parquet,
)
from tillworks.schemas import CATALOG, CUSTOMER_REVIEWS, GOLD, SALES
from tillworks.sources.bronze import scan_bronze
from tillworks.sources.layers import GOLD_REPORT, overwrite_gold
from tillworks.sources.storage import Storage
from tillworks.streaming import layers, reports, sessions, tickets
from tillworks.streaming.inbox import read_inbox
from tillworks.streaming.replay import replay, create_table_feed


class Inbox:
    def __init__(self, spark, folder: Path, schema=SALES):
        folder.mkdir()
        self.folder, self.schema = folder, schema
        self.stream = read_inbox(spark, str(folder), schema)

    def receive(self, *records) -> Path:
        path = self.folder / f"{len(os.listdir(self.folder))}.parquet"
        # Write to a temporary name and rename, so a running stream never reads a partial file.
        write_parquet(path.with_suffix(".part"), records, self.schema)
        return path.with_suffix(".part").rename(path)


@pytest.fixture
def inbox(spark, tmp_path) -> Inbox:
    return Inbox(spark, tmp_path / "inbox")


@pytest.fixture
def deliver(inbox, root):
    """Return a helper that writes lines to the inbox and runs a job on all available input."""

    def run(job, *lines) -> None:
        if lines:
            inbox.receive(*lines)
        job(inbox.stream, root).awaitTermination()

    return run


def make_line_at(day_and_time: str, **overrides) -> dict:
    return make_line(timestamp=f"2024-03-{day_and_time}", **overrides)


@pytest.mark.parametrize(
    ("job", "read", "measure"),
    [
        (layers.land_in_bronze, scan_bronze, "cantidad"),
        (layers.maintain_gold, GOLD_REPORT.read, "ingresos_totales"),
        (reports.maintain_hourly_sales, reports.HOURLY_SALES.read, "lineas"),
        (reports.maintain_daily_best_sellers, reports.DAILY_BEST_SELLERS.read, "total"),
        (sessions.maintain_store_sessions, sessions.STORE_SESSIONS.read, "lineas"),
        (tickets.maintain_ticket_totals, tickets.read_ticket_totals, "lineas"),
    ],
)
def test_crash_after_commit_does_not_double_count(
    spark, root, deliver, monkeypatch, job, read, measure
):
    original_create_json = Storage.create_json

    def commit_then_fail(storage, path, content):
        original_create_json(storage, path, content)
        raise OSError("injected failure")

    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="injected failure"
    ):
        patch.setattr(Storage, "create_json", commit_then_fail)
        deliver(job, make_line(), make_line())
    deliver(job)
    assert sum(value for (value,) in rows(read(spark, root), measure)) == 2
    deliver(job, make_line())
    assert sum(value for (value,) in rows(read(spark, root), measure)) == 3
    if job is layers.maintain_gold:
        assert rows(read(spark, root), "total_tickets") == [(1,)]


def test_ingests_old_files_and_ignores_non_parquet_files(spark, root, inbox, deliver):
    deliver(layers.land_in_bronze, make_line())
    os.utime(inbox.receive(make_line(lote_id=2)), (10**9, 10**9))
    (inbox.folder / "notas.txt").write_text("not sales")
    deliver(layers.land_in_bronze)
    assert row_multiset(scan_bronze(spark, root)) == row_multiset(
        [make_line(), make_line(lote_id=2)]
    )


def test_ticket_state_uses_rocksdb_without_changing_session_config(spark, root, inbox):
    inbox.receive(make_line())
    query = layers.maintain_gold(inbox.stream, root)
    query.awaitTermination()
    [operator] = query.lastProgress.stateOperators
    assert "rocksdbPutCount" in operator.customMetrics
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


def test_gold_stream_reads_each_line_once_and_preserves_unchanged_rows(
    spark, root, inbox, deliver
):
    deliver(
        layers.maintain_gold,
        make_line(),
        make_line(ticket_id=None),
        make_line(categoria=None),
    )
    inbox.receive(
        make_line(ticket_id=None),
        make_line(ticket_id=2),
        make_line(categoria="Bazar", cantidad=None),
    )
    query = layers.maintain_gold(inbox.stream, root)
    query.awaitTermination()
    assert query.lastProgress.numInputRows == 3
    assert row_multiset(
        GOLD_REPORT.read(spark, root).drop("tienda_id")
    ) == row_multiset([("Bebidas", 4.0, 3), (None, 1.0, 1), ("Bazar", 0.0, 1)])


def test_stream_rejects_table_written_by_another_job(spark, root, deliver):
    overwrite_gold(make_df(spark, [("TIENDA_01", "Bebidas", 1.0, 1)], GOLD), root)
    with pytest.raises(Exception, match="written by another job"):
        deliver(layers.maintain_gold, make_line())


def test_late_line_updates_its_hour_and_rewrites_only_its_week_partition(
    spark, root, deliver
):
    job = reports.maintain_hourly_sales
    deliver(job, make_line_at("04 10:00:00"), make_line_at("31 02:30:00"))
    files_before = set(reports.HOURLY_SALES.read(spark, root).inputFiles())
    deliver(job, make_line_at("04 10:59:59"))
    hourly_sales = reports.HOURLY_SALES.read(spark, root)
    assert dict(rows(hourly_sales, "hora", "lineas")) == {
        "2024-03-04 10:00:00": 2,
        "2024-03-31 02:00:00": 1,
    }
    assert len(files_before & set(hourly_sales.inputFiles())) == 1


def test_late_line_merges_sessions_across_week_boundary(spark, root, deliver):
    def read_sessions() -> list[tuple]:
        return sorted(
            rows(sessions.STORE_SESSIONS.read(spark, root), "inicio", "fin", "lineas")
        )

    job = sessions.maintain_store_sessions
    deliver(
        job,
        make_line_at("03 22:30:00"),
        make_line_at("04 00:30:00"),
        make_line_at("04 01:30:01"),
    )
    assert len(read_sessions()) == 3
    deliver(job, make_line_at("03 23:30:00"))
    assert read_sessions() == [
        ("2024-03-03 22:30:00", "2024-03-04 00:30:00", 3),
        ("2024-03-04 01:30:01", "2024-03-04 01:30:01", 1),
    ]


def test_multi_week_session_is_extended(spark, root, deliver):
    job = sessions.maintain_store_sessions
    deliver(
        job,
        *(
            make_line_at(f"{day:02d} {hour:02d}:00:00")
            for day in range(1, 20)
            for hour in range(24)
        ),
    )
    deliver(job, make_line_at("20 00:00:00"))
    assert rows(
        sessions.STORE_SESSIONS.read(spark, root), "inicio", "fin", "lineas"
    ) == [("2024-03-01 00:00:00", "2024-03-20 00:00:00", 19 * 24 + 1)]


def test_long_running_session_does_not_rewrite_old_week_partitions(
    spark, root, deliver
):
    job = sessions.maintain_store_sessions
    always_open_lines = [
        make_line_at(f"{day:02d} {hour:02d}:00:00")
        for day in range(1, 20)
        for hour in range(24)
    ]
    other_store_lines = [
        make_line_at(f"{day} 10:00:00", tienda_id="TIENDA_02")
        for day in ("01", "05", "12")
    ]
    deliver(job, *always_open_lines, *other_store_lines)
    folders_before = set(sessions.STORE_SESSIONS.open(spark, root).data_folders())
    deliver(job, make_line_at("20 00:00:00"), make_line_at("02 00:30:00"))
    snapshot = sessions.STORE_SESSIONS.open(spark, root)
    assert len(folders_before & set(snapshot.data_folders())) == 3
    assert row_multiset(snapshot.read(), "lineas") == {(1,): 3, (19 * 24 + 2,): 1}


def test_small_micro_batch_is_upserted_and_rewrites_only_its_date_partition(
    spark, root, deliver
):
    job = tickets.maintain_ticket_totals
    deliver(
        job, *(make_line_at(f"0{4 + n % 2} 10:00:00", ticket_id=n) for n in range(100))
    )
    folders_before = set(tickets.TICKET_TOTALS.open(spark, root).data_folders())
    for batch_id in (0, 2):
        deliver(job, make_line_at("05 10:00:00", ticket_id=7, lote_id=batch_id))
        snapshot = tickets.TICKET_TOTALS.open(spark, root)
        assert snapshot.read().count() == 100
    assert len(folders_before & set(snapshot.data_folders())) == 1
    totals = {row[1]: row[3:7] for row in rows(snapshot.read())}
    assert totals == dict.fromkeys(range(100), (1, 1.0, 1, 1)) | {7: (3, 3.0, 0, 2)}


def test_alert_is_cleared_when_rest_of_batch_is_valid(spark, root, deliver):
    def job(sales, root):
        catalog = make_df(spark, [("Vino", "Bebidas")], CATALOG)
        return reports.maintain_quality_alerts(sales, catalog, root)

    deliver(job, make_line(producto="Vno", cantidad=0), *[make_line()] * 23)
    assert rows(reports.QUALITY_ALERTS.read(spark, root).drop("tramo")) == [
        (1, 24, 1, 1, 1)
    ]
    deliver(job, make_line())
    assert reports.QUALITY_ALERTS.read(spark, root).isEmpty()


def test_reviews_are_deduplicated_across_micro_batches(spark, root, tmp_path, deliver):
    review_inbox = Inbox(spark, tmp_path / "reviews", CUSTOMER_REVIEWS)

    def job(sales, root):
        return reports.maintain_product_days(sales, review_inbox.stream, root)

    negative_review = make_review(1, es_positivo=False)
    review_inbox.receive(negative_review, negative_review)
    deliver(job, make_line(cantidad=3))
    review_inbox.receive(negative_review, make_review(2))
    deliver(job)
    product_days = reports.PRODUCT_DAYS.read(spark, root)
    assert rows(product_days, "lineas", "unidades", "resenas", "negativas") == [
        (1, 3, 2, 1)
    ]


def test_running_stream_picks_up_new_files(spark, root, inbox):
    query = layers.land_in_bronze(inbox.stream, root, every="100 milliseconds")
    try:
        for expected in (1, 2):
            inbox.receive(make_line())
            query.processAllAvailable()
            assert scan_bronze(spark, root).count() == expected
    finally:
        query.stop()


@pytest.mark.parametrize(
    ("names", "copied"),
    [
        (["p-1", "p-2", "p-10 {a,b}*[ñ]%"], False),
        ([f"lote_id={n}/p" for n in range(3)], True),
    ],
)
def test_unpartitioned_folder_is_replayed_without_copying(
    spark, root, tmp_path, names, copied
):
    for batch_id, name in enumerate(names):
        lines = [
            make_line(lote_id=batch_id),
            make_line(lote_id=batch_id, timestamp="ayer"),
        ]
        write_parquet(tmp_path / "sales" / f"{name}.parquet", lines)
    feeds = []
    metrics = measure_spark_metrics(
        spark,
        lambda: feeds.append(create_table_feed(spark, str(tmp_path / "sales"), SALES)),
    )
    assert bool(metrics["moved"]) == copied

    replay(lambda: tickets.maintain_ticket_totals(feeds[0].stream, root), *feeds)
    assert tickets.TICKET_TOTALS.open(spark, root).notes["increment"] == 2
    assert row_multiset(tickets.read_ticket_totals(spark, root)) == row_multiset(
        [
            ("TIENDA_01", 1, timestamp, 3, 3.0, 0, 2)
            for timestamp in ("2024-03-04 10:00:00", "ayer")
        ]
    )
