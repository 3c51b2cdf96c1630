"""Tests for detecting duplicate batch uploads."""

from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from tests.support import make_df, make_line, rows
from tillworks.operators import batches


def test_lines_with_null_batch_id_are_not_reported_as_duplicates(spark):
    sales_df = make_df(
        spark, [make_line(lote_id=batch_id) for batch_id in (None, 1, 2)]
    )
    assert rows(batches.duplicate_batches(sales_df)) == [(2, 1, 1, 1.0)]


def test_checksum_collisions_do_not_produce_false_duplicates(spark, monkeypatch):
    original_checksum = batches.checksum

    def collide_on_first_seed(columns, seed):
        return original_checksum(columns, seed) if seed else F.max(lit(0))

    monkeypatch.setattr(batches, "checksum", collide_on_first_seed)
    sales_df = make_df(
        spark,
        [
            make_line(lote_id=1),
            make_line(lote_id=2, producto="Zumo"),
            make_line(lote_id=3),
        ],
    )
    assert rows(batches.duplicate_batches(sales_df)) == [(3, 1, 1, 1.0)]
