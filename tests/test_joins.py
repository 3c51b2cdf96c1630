"""Tests for lookup joins: parity with a plain join, hot key salting and broadcast sizing."""

import pytest
from pyspark.sql.functions import (
    array_repeat,
    col,
    lit,
    repeat,
    spark_partition_id,
    when,
)

from tests.support import NO_BROADCASTS, row_multiset, physical_plan, create_session
from tillworks.operators.joins import (
    BROADCAST_LIMIT_SETTING,
    fits_broadcast,
    join_lookup,
)


def make_skewed_join_inputs(spark):
    join_key = when(col("id") % 2 == 0, 0).when(col("id") % 7 != 0, col("id") % 50)
    skewed_df = spark.range(4000).withColumn("key", join_key)
    return skewed_df, spark.range(40).select(
        col("id").alias("key"), (-col("id")).alias("value")
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_anti"])
def test_salted_join_matches_plain_join(spark_without_broadcasts, how):
    skewed_df, lookup_df = make_skewed_join_inputs(spark_without_broadcasts)
    joined_df = join_lookup(skewed_df, lookup_df, ["key"], ["id"], how)
    assert "SortMergeJoin" in physical_plan(joined_df)
    assert row_multiset(joined_df) == row_multiset(
        skewed_df.join(lookup_df, "key", how)
    )


def test_hot_key_is_spread_across_partitions_without_aqe(spark):
    session = create_session(
        spark, NO_BROADCASTS | {"spark.sql.adaptive.enabled": "false"}
    )
    joined_df = join_lookup(*make_skewed_join_inputs(session), ["key"], ["id"])
    key_partitions = row_multiset(joined_df.select("key", spark_partition_id()))
    assert len([partition_id for key, partition_id in key_partitions if key == 0]) > 1


def test_broadcast_check_uses_actual_data_size(spark):
    session = create_session(spark, {BROADCAST_LIMIT_SETTING: "2000"})
    df = session.range(10)
    assert fits_broadcast(df.withColumn("text", lit(None).cast("string")))
    assert not fits_broadcast(df.withColumn("text", repeat(lit("x"), 300)))
    assert not fits_broadcast(df.withColumn("list", array_repeat("id", 300)))
