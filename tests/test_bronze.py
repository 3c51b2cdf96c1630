"""Tests that Bronze appends and corrections neither drop nor duplicate rows."""

from pathlib import Path

import pytest
from pyspark.sql.functions import col, lit

from tests.support import (
    row_multiset,
    measure_spark_metrics,
    with_failing_column,
    make_df,
    make_line,
    parquet_file_mtimes,
    write_parquet,
)
from tillworks.schemas import SALES, SchemaMismatch
from tillworks.sources.bronze import (
    append_bronze,
    bronze_folder,
    list_input_files,
    replace_batches,
    scan_bronze,
    scan_files,
    scan_glob,
)
from tillworks.sources.storage import Storage

LINES = [
    make_line(),
    make_line(),
    make_line(lote_id=2, timestamp="ayer", precio_unitario=None, cantidad=-1),
]


def test_append_adds_rows_without_modifying_existing_files(spark, root):
    append_bronze(make_df(spark, LINES), root)
    original_mtimes = parquet_file_mtimes(bronze_folder(root))
    append_bronze(make_df(spark, LINES).select(*reversed(SALES.names)), root)
    assert row_multiset(scan_bronze(spark, root)) == row_multiset(LINES * 2)
    assert original_mtimes.items() < parquet_file_mtimes(bronze_folder(root)).items()


@pytest.mark.parametrize(
    "spoil",
    [
        lambda df: df.drop("cantidad"),
        lambda df: df.withColumn("cantidad", col("cantidad").cast("int")),
        lambda df: df.withColumn("caja", lit(1)),
    ],
    ids=["missing", "mistyped", "extra"],
)
def test_schema_mismatch_is_rejected_before_writing(spark, root, spoil):
    for write_fn in (append_bronze, replace_batches):
        with pytest.raises(SchemaMismatch):
            write_fn(spoil(make_df(spark, LINES)), root)
    assert not Path(root).exists()


@pytest.mark.parametrize("name", ["", "_hidden", "../outside", "a*"])
def test_unsafe_delivery_names_are_rejected(spark, root, name):
    with pytest.raises(ValueError, match="delivery name"):
        append_bronze(make_df(spark, LINES), root, name)


def test_failed_append_commits_nothing_and_retry_is_idempotent(spark, root):
    with pytest.raises(Exception, match="injected failure"):
        append_bronze(
            with_failing_column(make_df(spark, LINES), "cantidad"), root, "monday"
        )
    assert scan_bronze(spark, root).isEmpty()
    assert [append_bronze(make_df(spark, LINES), root, "monday") for _ in range(2)] == [
        True,
        False,
    ]
    assert row_multiset(scan_bronze(spark, root)) == row_multiset(LINES)


def test_retry_completes_partially_moved_delivery(spark, root, monkeypatch):
    original_move = Storage.move

    def move_first_part_only(storage, source, target):
        if target.endswith(".json") or "part-00000" in target:
            return original_move(storage, source, target)
        raise OSError("connection lost")

    sales_df = make_df(spark, LINES * 4).repartition(4)
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Storage, "move", move_first_part_only)
        append_bronze(sales_df, root, "monday")
    assert 0 < scan_bronze(spark, root).count() < 12
    append_bronze(sales_df, root, "monday")
    assert row_multiset(scan_bronze(spark, root)) == row_multiset(LINES * 4)


def test_bronze_scan_reads_parquet_recursively_but_glob_does_not(spark, root):
    bronze_dir = Path(bronze_folder(root))
    write_parquet(bronze_dir / "top.parquet", LINES[:1])
    write_parquet(bronze_dir / "reenvios" / "dia=4" / "deep [1] 5%.parquet", LINES[1:])
    (bronze_dir / "notas.txt").write_text("not sales")
    assert row_multiset(scan_bronze(spark, root)) == row_multiset(LINES)
    assert row_multiset(
        scan_files(spark, root, list_input_files(scan_bronze(spark, root)))
    ) == row_multiset(LINES)
    assert row_multiset(scan_glob(spark, f"{bronze_dir}/*.parquet")) == row_multiset(
        LINES[:1]
    )


def test_files_without_batch_ids_are_read_and_never_replaced(spark, root):
    write_parquet(f"{bronze_folder(root)}/old.parquet", [make_line()], SALES[:-1])
    replace_batches(make_df(spark, [make_line()]), root)
    assert row_multiset(scan_bronze(spark, root)) == row_multiset(
        [make_line(lote_id=None), make_line()]
    )


def test_corrections_replace_whole_batches_and_are_idempotent(spark, root):
    append_bronze(make_df(spark, LINES).coalesce(1), root, "mixed")
    append_bronze(make_df(spark, [make_line(lote_id=3)]), root, "other")
    corrected_rows = [
        make_line(cantidad=5),
        make_line(cantidad=5),
        make_line(lote_id=4),
    ]
    for _ in range(2):
        replace_batches(make_df(spark, corrected_rows), root)
        assert row_multiset(scan_bronze(spark, root)) == row_multiset(
            [*corrected_rows, LINES[2], make_line(lote_id=3)]
        )
    rewritten_df = spark.read.parquet(
        *parquet_file_mtimes(f"{root}/bronze/_corrections")
    )
    assert (3,) not in row_multiset(rewritten_df, "lote_id")


def test_correction_scans_input_once_for_batch_ids_and_once_to_write(
    spark, root, tmp_path
):
    write_parquet(tmp_path / "delivery.parquet", LINES)
    delivery_df = spark.read.parquet(str(tmp_path / "delivery.parquet"))
    assert measure_spark_metrics(spark, lambda: replace_batches(delivery_df, root))[
        "read"
    ] == 2 * len(LINES)


def test_empty_corrections_and_null_batch_ids_replace_nothing(spark, root):
    existing_rows = [*LINES, make_line(lote_id=None)]
    null_batch_rows = [make_line(lote_id=None, cantidad=5)] * 2
    append_bronze(make_df(spark, existing_rows), root)
    for delivery in ([], null_batch_rows):
        replace_batches(make_df(spark, delivery), root)
        assert row_multiset(scan_bronze(spark, root)) == row_multiset(
            existing_rows + delivery
        )


def test_failed_correction_preserves_existing_batches(spark, root):
    append_bronze(make_df(spark, LINES), root)
    with pytest.raises(Exception, match="injected failure"):
        replace_batches(
            with_failing_column(make_df(spark, [make_line()]), "cantidad"), root
        )
    assert row_multiset(scan_bronze(spark, root)) == row_multiset(LINES)
