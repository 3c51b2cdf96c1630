"""Tests for atomic writes to versioned tables."""

from datetime import date

import pytest

from tests.support import (
    row_multiset,
    with_failing_column,
    make_df,
    parquet_file_mtimes,
    create_session,
)
from tillworks.schemas import DATE, LONG, SchemaMismatch, schema
from tillworks.scratch import materialize, new_scratch_path
from tillworks.sources.tables import Table

TABLE_SCHEMA = schema(fecha=DATE, total=LONG)
WHOLE = Table("whole", TABLE_SCHEMA)
BY_DAY = Table("by_day", TABLE_SCHEMA, "fecha")
MONDAY = date(2024, 3, 4)
TUESDAY = date(2024, 3, 5)
ROWS = [(MONDAY, 1), (TUESDAY, 2), (None, 3)]


@pytest.fixture(params=[WHOLE, BY_DAY], ids=lambda table: table.location)
def table(request, spark, root) -> Table:
    request.param.replace(make_df(spark, ROWS, TABLE_SCHEMA), root)
    return request.param


def test_unwritten_table_is_empty_and_does_not_exist(spark, root):
    snapshot = WHOLE.open(spark, root)
    assert not snapshot.exists
    assert snapshot.read().isEmpty() and snapshot.read().schema == TABLE_SCHEMA
    assert snapshot.replace(snapshot.read()).exists


def test_reads_have_snapshot_isolation(spark, root, table):
    original = table.read(spark, root)
    assert row_multiset(
        table.replace(make_df(spark, ROWS[:1], TABLE_SCHEMA), root)
    ) == row_multiset(ROWS[:1])
    assert row_multiset(original) == row_multiset(ROWS)


def test_failed_write_leaves_table_unchanged(spark, root, table):
    with pytest.raises(Exception, match="injected failure"):
        table.replace(
            with_failing_column(make_df(spark, ROWS[:1], TABLE_SCHEMA), "total"), root
        )
    with pytest.raises(SchemaMismatch):
        table.replace(make_df(spark, ROWS[:1], TABLE_SCHEMA).drop("total"), root)
    assert row_multiset(table.read(spark, root)) == row_multiset(ROWS)


def test_concurrent_write_from_stale_snapshot_fails(spark, root, table):
    stale_snapshot = table.open(spark, root)
    table.replace(make_df(spark, ROWS[:1], TABLE_SCHEMA), root)
    with pytest.raises(FileExistsError):
        stale_snapshot.replace(make_df(spark, ROWS[1:], TABLE_SCHEMA))
    assert row_multiset(table.read(spark, root)) == row_multiset(ROWS[:1])


def test_partitions_are_overwritten_and_cleared_independently(spark, root):
    original = BY_DAY.open(spark, root).replace(make_df(spark, ROWS, TABLE_SCHEMA))
    updated = original.replace(
        make_df(spark, [(None, 30)], TABLE_SCHEMA), [None, TUESDAY]
    )
    assert row_multiset(updated.read()) == row_multiset([(MONDAY, 1), (None, 30)])
    assert updated.read([MONDAY]).inputFiles() == original.read([MONDAY]).inputFiles()
    with pytest.raises(ValueError, match="outside the partitions"):
        updated.replace(make_df(spark, ROWS, TABLE_SCHEMA), [MONDAY])


def test_superseded_folders_are_listed_but_not_deleted(spark, root):
    first = WHOLE.open(spark, root).replace(make_df(spark, ROWS, TABLE_SCHEMA))
    second = first.replace(first.read())
    assert second.unused_folders() == first.data_folders()
    assert first.unused_folders() == []
    assert parquet_file_mtimes(first.data_folders()[0])
    assert row_multiset(spark.read.parquet(*second.data_folders())) == row_multiset(
        ROWS
    )


def test_open_resolves_latest_version(spark, root):
    for version in range(1, 11):
        WHOLE.open(spark, root).manifest.publish_next({"notes": {"number": version}})
        assert WHOLE.open(spark, root).notes == {"number": version}


def test_root_can_be_uri_with_spaces(spark, tmp_path):
    assert row_multiset(
        BY_DAY.replace(make_df(spark, ROWS, TABLE_SCHEMA), f"file://{tmp_path}/a b")
    ) == row_multiset(ROWS)


def test_scratch_storage_uses_session_checkpoint_dir(spark, tmp_path):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert materialize(spark.range(3)).count() == 3
    assert checkpoint_dir in spark.sparkContext.getCheckpointDir()
    other_session = create_session(
        spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
    )
    other_session.conf.set("spark.checkpoint.dir", str(tmp_path))
    assert new_scratch_path(other_session).startswith(f"{tmp_path}/")
