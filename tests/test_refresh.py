"""Tests for the main refresh pipeline, including table state after a stage fails."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.support import (
    row_multiset,
    make_model_call,
    measure_spark_metrics,
    make_df,
    make_line,
    make_response_body,
    rows,
    write_parquet,
)
from tillworks.jobs import refresh
from tillworks.operators.dashboard import dashboard_kpis
from tillworks.operators.enrichment import make_replay_model
from tillworks.schemas import GOLD, MODEL_REPLIES
from tillworks.sources import layers
from tillworks.sources.bronze import (
    append_bronze,
    bronze_folder,
    replace_batches,
    scan_bronze,
)

LINES = [make_line(), make_line(producto="Zumo", ticket_id=2)]
REPORT = [("TIENDA_01", "Bebidas", 2.0, 2)]
RUN_TIME = "2024-04-18 06:00:00"


def status_by_stage(outcomes) -> dict[str, str]:
    return {outcome.stage: outcome.status for outcome in outcomes}


def make_recorded_model(spark, *calls):
    return make_replay_model(make_df(spark, calls, MODEL_REPLIES))


def test_missing_gold_report_does_not_raise(spark, root, caplog):
    assert layers.scan_gold(spark, root) is None
    assert rows(dashboard_kpis(layers.gold_or_empty(spark, root))) == [
        (0.0, 0, 0, "0.00 €", "0")
    ]
    assert "No data yet" in caplog.text


def test_gold_refresh_is_skipped_without_bronze_files(spark, root):
    layers.overwrite_gold(make_df(spark, REPORT, GOLD), root)
    assert refresh.refresh_gold(spark, root).status == "skipped"
    Path(bronze_folder(root)).mkdir(parents=True)
    Path(bronze_folder(root), "notas.txt").write_text("not sales")
    assert refresh.refresh_gold(spark, root).status == "skipped"
    assert rows(layers.scan_gold(spark, root)) == REPORT


def test_corrupt_file_fails_refresh_and_preserves_gold(spark, root):
    append_bronze(make_df(spark, LINES), root)
    assert str(refresh.refresh_gold(spark, root)) == "gold: done (2 lines read)"
    # Write a deliberately corrupt Parquet file.
    Path(bronze_folder(root), "roto.parquet").write_text("not a Parquet file")
    with pytest.raises(Exception, match="roto.parquet"):
        refresh.refresh_gold(spark, root)
    assert rows(layers.scan_gold(spark, root)) == REPORT


def test_cached_report_is_republished_without_rescanning_unchanged_files(spark, root):
    append_bronze(make_df(spark, LINES), root)
    report_cache, outcomes = {}, []

    def measure_rows_read(*refresh_args) -> int:
        layers.overwrite_gold(make_df(spark, [], GOLD), root)
        metrics = measure_spark_metrics(
            spark,
            lambda: outcomes.append(refresh.refresh_gold(spark, root, *refresh_args)),
        )
        assert rows(layers.scan_gold(spark, root)) == REPORT
        return metrics["read"]

    assert [
        measure_rows_read(report_cache),
        measure_rows_read(report_cache),
        measure_rows_read(),
    ] == [2, 0, 2]
    assert set(map(str, outcomes)) == {"gold: done (2 lines read)"}


def test_any_bronze_change_invalidates_cached_report(spark, root):
    report_cache = {}
    null_key_line = make_line(tienda_id=None, categoria=None, ticket_id=None)

    def refresh_and_read_gold() -> list[tuple]:
        refresh.refresh_gold(spark, root, report_cache)
        return rows(layers.scan_gold(spark, root))

    assert refresh.refresh_gold(spark, root, report_cache).status == "skipped"
    append_bronze(make_df(spark, []), root)
    assert refresh_and_read_gold() == []
    append_bronze(make_df(spark, [null_key_line] * 2), root)
    assert refresh_and_read_gold() == refresh_and_read_gold() == [(None, None, 2.0, 1)]
    replace_batches(make_df(spark, [null_key_line | {"cantidad": None}]), root)
    assert refresh_and_read_gold() == [(None, None, 0.0, 1)]
    write_parquet(
        f"{bronze_folder(root)}/reenvios/late.parquet",
        [null_key_line | {"ticket_id": 7}],
    )
    assert refresh_and_read_gold() == [(None, None, 1.0, 2)]


def test_pipeline_runs_end_to_end_on_empty_root(spark, root):
    model = make_recorded_model(
        spark, make_model_call(1, cuerpo=make_response_body("\u00a0Muy rico\n"))
    )
    outcomes = refresh.ingest_and_refresh(
        make_df(spark, LINES), root, model=model, as_of=RUN_TIME
    )

    assert status_by_stage(outcomes) == {
        "landing": "done",
        "reviews": "done",
        "gold": "done",
    }
    assert (
        outcomes[1].detail
        == "1 of 2 calls succeeded; one error: no usable reply on record"
    )
    assert rows(layers.REVIEWS.read(spark, root)) == [
        (RUN_TIME, "Vino", "Bebidas", "Muy rico", "AI_Generated")
    ]
    assert rows(spark.table("v_gold_reporte")) == REPORT
    assert (
        row_multiset(spark.table("ventas_raw"))
        == row_multiset(spark.table("v_bronze_ventas"))
        == row_multiset(LINES)
    )


def test_existing_reviews_are_preserved_when_all_calls_fail(spark, root):
    assert (
        refresh.refresh_reviews(spark, root, make_recorded_model(spark)).status
        == "skipped"
    )
    assert not layers.REVIEWS.open(spark, root).exists
    append_bronze(make_df(spark, LINES), root)
    refresh.refresh_reviews(spark, root, make_recorded_model(spark, make_model_call(1)))
    overloaded_model = make_recorded_model(
        spark, make_model_call(1), make_model_call(2, estado_http=503)
    )
    assert refresh.refresh_reviews(spark, root, overloaded_model).status == "failed"
    assert rows(layers.REVIEWS.read(spark, root), "review_cliente") == [("Muy rico",)]


def test_model_failure_does_not_block_gold_or_leak_api_key(spark, root, caplog):
    def failing_model(prompts):
        # The API key is a dummy value.
        raise RuntimeError("could not sign in with not-a-real-key")

    outcomes = refresh.ingest_and_refresh(
        make_df(spark, LINES), root, model=failing_model
    )
    assert status_by_stage(outcomes) == {
        "landing": "done",
        "reviews": "failed",
        "gold": "done",
    }
    assert "not-a-real-key" not in f"{outcomes} {caplog.text}"
    assert rows(layers.scan_gold(spark, root)) == REPORT


def test_interrupted_run_resumes_without_duplicate_ingestion(spark, root):
    refresh.ingest_and_refresh(make_df(spark, LINES), root, model=None)
    interrupted_run = refresh.run_refresh_stages(
        make_df(spark, LINES), root, "tuesday", model=None
    )
    assert next(interrupted_run).stage == "landing"
    interrupted_run.close()
    assert rows(layers.scan_gold(spark, root)) == REPORT

    new_session = spark.newSession()
    outcomes = refresh.ingest_and_refresh(
        make_df(new_session, LINES), root, "tuesday", model=None
    )
    assert status_by_stage(outcomes) == {
        "landing": "skipped",
        "reviews": "skipped",
        "gold": "done",
    }
    assert row_multiset(scan_bronze(spark, root)) == row_multiset(LINES * 2)
    assert rows(new_session.table("v_gold_reporte").agg(F.sum("ingresos_totales"))) == [
        (4.0,)
    ]
