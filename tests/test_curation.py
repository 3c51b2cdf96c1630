"""Tests for which files the compaction, backfill, validation and review jobs write or preserve."""

from datetime import date, timedelta

import pytest
from pyspark.sql import Observation

from tests.support import (
    row_multiset,
    measure_spark_metrics,
    with_failing_column,
    make_df,
    make_line,
    rows,
)
from tillworks.jobs import curation, reports
from tillworks.jobs.reviews import CURRENT_REVIEWS, upsert_current_reviews
from tillworks.operators.quality import with_first_violation
from tillworks.operators.sales import daily_store_report
from tillworks.schemas import CATALOG, REVIEWS
from tillworks.sources.bronze import append_bronze, scan_bronze
from tillworks.sources.tables import Snapshot

DAYS = [date(2024, 3, 1) + timedelta(offset) for offset in range(12)]
HISTORY = [
    make_line(timestamp=f"{day} {time}")
    for day in DAYS
    for time in ("00:00:00", "23:59:59")
]


def test_compaction_writes_one_file_per_date_and_keeps_null_date_rows(spark, root):
    lines = [
        *HISTORY[:6],
        make_line(timestamp=None),
        make_line(timestamp="2024-02-30 10:00:00"),
    ] * 3
    compacted_df = curation.compact_by_day(make_df(spark, lines).repartition(8), root)
    assert row_multiset(compacted_df.drop("fecha")) == row_multiset(lines)
    assert len(compacted_df.inputFiles()) == 4
    null_date_df = curation.SALES_BY_DAY.open(spark, root).read([None])
    assert (null_date_df.count(), len(null_date_df.inputFiles())) == (6, 1)


def test_compaction_that_drops_rows_is_not_published(spark, root, monkeypatch):
    original_write = Snapshot._write
    monkeypatch.setattr(
        Snapshot, "_write", lambda snapshot, df: original_write(snapshot, df.distinct())
    )
    with pytest.raises(RuntimeError, match="not published"):
        curation.compact_by_day(make_df(spark, [make_line(), make_line()]), root)
    assert not curation.SALES_BY_DAY.open(spark, root).exists


@pytest.mark.parametrize(
    "lines",
    [
        HISTORY[:4],
        [dict.fromkeys(make_line()), make_line(timestamp="ayer", ticket_id=None)] * 2,
        [],
    ],
    ids=["sound", "odd", "empty"],
)
def test_compaction_scans_input_and_output_once_each(spark, root, lines):
    append_bronze(make_df(spark, lines), root)
    metrics = measure_spark_metrics(
        spark, lambda: curation.compact_by_day(scan_bronze(spark, root), root)
    )
    assert metrics["read"] == 2 * len(lines)
    snapshot = curation.SALES_BY_DAY.open(spark, root)
    assert snapshot.exists and row_multiset(
        snapshot.read().drop("fecha")
    ) == row_multiset(lines)


@pytest.mark.parametrize(
    "spoil",
    [lambda df: df.limit(0), lambda df: df.replace("Vino", "Zumo")],
    ids=["emptied", "altered"],
)
def test_corrupted_compaction_preserves_previous_snapshot(
    spark, root, monkeypatch, spoil
):
    curation.compact_by_day(make_df(spark, [make_line()]), root)
    original_write = Snapshot._write
    monkeypatch.setattr(
        Snapshot, "_write", lambda snapshot, df: original_write(snapshot, spoil(df))
    )
    with pytest.raises(RuntimeError, match="not published"):
        curation.compact_by_day(make_df(spark, [make_line(), make_line()]), root)
    assert row_multiset(
        curation.SALES_BY_DAY.read(spark, root).drop("fecha")
    ) == row_multiset([make_line()])


def test_valid_compaction_tolerates_double_counted_observation_metrics(
    spark, root, monkeypatch
):
    original_get = Observation.get.fget
    doubled_get = property(
        lambda observation: {
            name: 2 * value for name, value in original_get(observation).items()
        }
    )
    monkeypatch.setattr(Observation, "get", doubled_get)
    compacted_df = curation.compact_by_day(make_df(spark, HISTORY[:4]), root)
    assert row_multiset(compacted_df.drop("fecha")) == row_multiset(HISTORY[:4])


def test_backfill_rewrites_only_affected_partitions_and_is_idempotent(spark, root):
    affected_dates = [date(2000, 1, 1), *DAYS[::2]]
    unaffected_dates = DAYS[1::2]
    new_rows = [
        make_line(timestamp=f"{day} 12:00:00", ticket_id=2) for day in affected_dates
    ]
    new_rows.append(make_line(timestamp=f"{unaffected_dates[0]} 25:00:00"))
    all_sales_df = make_df(spark, HISTORY + new_rows)

    def get_unaffected_files() -> set[str]:
        return set(
            reports.DAILY_REPORT.open(spark, root).read(unaffected_dates).inputFiles()
        )

    reports.build_daily_report(make_df(spark, HISTORY), root)
    original_files = get_unaffected_files()
    for _ in range(2):
        rewritten_dates = reports.backfill_daily_report(
            all_sales_df, make_df(spark, new_rows), root
        )
        assert sorted(rewritten_dates) == affected_dates
        assert row_multiset(reports.DAILY_REPORT.read(spark, root)) == row_multiset(
            daily_store_report(all_sales_df)
        )
        assert get_unaffected_files() == original_files


def test_initial_backfill_builds_all_partitions(spark, root):
    history_df = make_df(spark, HISTORY[:6])
    assert (
        sorted(reports.backfill_daily_report(history_df, history_df.limit(1), root))
        == DAYS[:3]
    )
    assert row_multiset(reports.DAILY_REPORT.read(spark, root)) == row_multiset(
        daily_store_report(history_df)
    )


def test_upsert_replaces_review_only_when_strictly_newer(spark, root):
    def make_reviews_df(hour: int, text: str, *products: str):
        # These reviews are synthetic test data.
        records = [
            (f"2024-03-04 {hour}:00:00", name, "Bebidas", text, None)
            for name in products
        ]
        return make_df(spark, records, REVIEWS)

    upsert_current_reviews(make_reviews_df(10, "primera", "Vino", "Zumo"), root)
    incoming_df = make_reviews_df(10, "empate", "Vino", "Agua").union(
        make_reviews_df(11, "nueva", "Zumo")
    )
    expected = {"Vino": "primera", "Zumo": "nueva", "Agua": "empate"}
    for _ in range(2):
        merged_df = upsert_current_reviews(incoming_df, root)
        assert dict(rows(merged_df, "producto", "review_cliente")) == expected

    with pytest.raises(Exception, match="injected failure"):
        upsert_current_reviews(
            with_failing_column(make_reviews_df(12, "rota", "Vino"), "review_cliente"),
            root,
        )
    assert row_multiset(CURRENT_REVIEWS.read(spark, root)) == row_multiset(merged_df)


def test_validation_does_not_buffer_rows_with_default_writer_config(spark, root):
    session = spark.newSession()
    config_key = "spark.sql.maxConcurrentOutputFileWriters"
    session.conf.unset(config_key)
    sales_df = make_df(session, [make_line(), make_line(cantidad=0)] * 500).coalesce(1)
    catalog_df = make_df(session, [("Vino", "Bebidas")], CATALOG)

    validation_metrics = measure_spark_metrics(
        session, lambda: with_first_violation(sales_df, catalog_df).collect()
    )
    write_metrics = measure_spark_metrics(
        session, lambda: curation.validate_and_quarantine(sales_df, catalog_df, root)
    )
    assert write_metrics["memory"] <= validation_metrics["memory"]
    assert session.conf.get(config_key, None) is None
    assert row_multiset(curation.read_valid_lines(session, root)) == row_multiset(
        [make_line()] * 500
    )
    assert row_multiset(curation.quarantined_lines(session, root), "motivo") == {
        ("cantidad",): 500
    }
