"""Tests that incremental merges into Gold match a full rebuild."""

import pytest

from tests.support import (
    row_multiset,
    with_failing_column,
    make_df,
    make_line,
    write_parquet,
)
from tillworks.jobs import gold_merge
from tillworks.jobs.gold_merge import catch_up_gold, merge_into_gold, seed_gold
from tillworks.jobs.refresh import refresh_gold
from tillworks.operators.sales import gold_store_report
from tillworks.schemas import GOLD
from tillworks.sources.bronze import (
    append_bronze,
    bronze_folder,
    replace_batches,
    scan_bronze,
)
from tillworks.sources.layers import GOLD_REPORT, overwrite_gold, scan_gold
from tillworks.sources.tables import COMPANIONS

HISTORY = [
    make_line(),
    make_line(ticket_id=None),
    make_line(tienda_id=None),
    make_line(categoria="Despensa"),
]
DELIVERY = [
    make_line(),
    make_line(ticket_id=None),
    make_line(tienda_id=None, ticket_id=2),
    make_line(categoria=None),
]


@pytest.mark.parametrize("session", ["spark", "spark_without_broadcasts"])
def test_merge_counts_distinct_tickets_and_is_idempotent(request, session, root):
    spark = request.getfixturevalue(session)
    seed_gold(make_df(spark, HISTORY), root)
    expected = [
        ("TIENDA_01", "Bebidas", 4.0, 2, "updated"),
        (None, "Bebidas", 2.0, 2, "updated"),
        ("TIENDA_01", None, 1.0, 1, "inserted"),
        ("TIENDA_01", "Despensa", 1.0, 1, "unchanged"),
    ]
    assert row_multiset(
        merge_into_gold(make_df(spark, DELIVERY), root, "monday")
    ) == row_multiset(expected)
    rerun_df = merge_into_gold(make_df(spark, DELIVERY), root, "monday")
    assert row_multiset(rerun_df) == row_multiset(
        [(*row[:-1], "unchanged") for row in expected]
    )


def test_failed_merge_preserves_gold_and_can_be_retried(spark, root):
    original_rows = row_multiset(seed_gold(make_df(spark, HISTORY), root))
    with pytest.raises(Exception, match="injected failure"):
        merge_into_gold(
            with_failing_column(make_df(spark, DELIVERY), "cantidad"), root, "monday"
        )
    assert row_multiset(scan_gold(spark, root)) == original_rows
    merge_into_gold(make_df(spark, DELIVERY), root, "monday")
    assert row_multiset(scan_gold(spark, root)) == row_multiset(
        gold_store_report(make_df(spark, HISTORY + DELIVERY))
    )


def test_merge_rejects_report_without_ticket_index(spark, root):
    overwrite_gold(gold_store_report(make_df(spark, HISTORY)), root)
    with pytest.raises(ValueError, match="seed_gold"):
        merge_into_gold(make_df(spark, DELIVERY), root, "monday")


def test_catch_up_handles_appends_corrections_and_rebuilds(spark, root):
    def catch_up_and_get_actions() -> set[str]:
        gold_df = catch_up_gold(spark, root)
        assert row_multiset(gold_df.drop("accion")) == row_multiset(
            gold_store_report(scan_bronze(spark, root))
        )
        return {action for (action,) in row_multiset(gold_df, "accion")}

    assert catch_up_and_get_actions() == set() and scan_gold(spark, root) is None
    append_bronze(make_df(spark, HISTORY), root)
    assert catch_up_and_get_actions() == {"inserted"}
    assert catch_up_and_get_actions() == {"unchanged"}
    for _ in range(2):
        append_bronze(make_df(spark, DELIVERY), root)
    assert catch_up_and_get_actions() == {"inserted", "updated", "unchanged"}
    replace_batches(make_df(spark, [make_line(cantidad=7)]), root)
    assert catch_up_and_get_actions() == {"inserted"}
    append_bronze(make_df(spark, [make_line()]), root)
    assert catch_up_and_get_actions() == {"updated"}
    refresh_gold(spark, root)
    assert catch_up_and_get_actions() == {"inserted"}


def test_catch_up_does_not_double_count_after_manual_seed(spark, root):
    append_bronze(make_df(spark, HISTORY), root)
    seeded_rows = row_multiset(seed_gold(scan_bronze(spark, root), root))
    assert row_multiset(catch_up_gold(spark, root).drop("accion")) == seeded_rows


def test_unused_folders_exclude_active_ticket_index(spark, root):
    seed_gold(make_df(spark, HISTORY), root)
    merge_into_gold(make_df(spark, DELIVERY), root, "monday")
    snapshot = GOLD_REPORT.open(spark, root)
    unused_schemas = {
        tuple(spark.read.parquet(folder).columns)
        for folder in snapshot.unused_folders()
    }
    assert unused_schemas == {tuple(GOLD.names), ("delivery", "file")}


def test_catch_up_counts_new_files_once_in_any_directory_and_compacts_index(
    spark, root, monkeypatch
):
    monkeypatch.setattr(gold_merge, "_COMPACT_AT_FOLDERS", 2)
    write_parquet(f"{bronze_folder(root)}/reenvios/first.parquet", HISTORY)
    catch_up_gold(spark, root)
    for write_fn in (append_bronze, merge_into_gold):
        write_fn(make_df(spark, DELIVERY), root, "monday")
    write_parquet(
        f"{bronze_folder(root)}/reenvios/second file.parquet",
        [make_line(ticket_id=9), make_line()],
    )
    merged_df = catch_up_gold(spark, root).drop("accion")
    assert row_multiset(merged_df) == row_multiset(
        gold_store_report(scan_bronze(spark, root))
    )
    assert len(GOLD_REPORT.open(spark, root).notes[COMPANIONS]) == 3


def test_ticket_index_scan_is_pruned_for_small_delivery(spark, root):
    history = [
        make_line(tienda_id=f"TIENDA_0{n % 3}", ticket_id=n // 3) for n in range(300)
    ]
    seed_gold(make_df(spark, history), root)
    snapshot = GOLD_REPORT.open(spark, root)
    delivery_df = make_df(spark, [make_line(ticket_id=5), make_line(ticket_id=7)])
    pruned_df = gold_merge.read_pruned_ticket_index(
        delivery_df, snapshot, snapshot.notes[COMPANIONS][1:]
    )
    assert row_multiset(pruned_df, "ticket_id") == row_multiset([(5,), (6,), (7,)])
    scan_metadata = (
        pruned_df._jdf.queryExecution()
        .sparkPlan()
        .collectLeaves()
        .head()
        .metadata()
        .toString()
    )
    assert "GreaterThanOrEqual(ticket_id,5)" in scan_metadata
