"""Tests that lookup joins match a plain join and handle key skew without adaptive execution."""

import pytest
from pyspark.sql.functions import col, expr, spark_partition_id

from tests.llm.support import with_conflicting_columns
from tests.support import collect_rows, collect_sorted_rows
from viewtide.llm.lookups import join_lookup
from viewtide.sources import storage

ROW_COUNT = 6000


@pytest.fixture
def shuffling(spark, monkeypatch):
    """Return a session with broadcast joins and adaptive skew handling disabled."""
    monkeypatch.setattr(storage, "fits_broadcast", lambda *_: False)
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.shuffle.partitions", "32")
    return session


def pages_and_notes(spark):
    """Build skewed pages and a lookup table. A third share one host; a third have a null host."""
    host = expr("CASE id % 3 WHEN 0 THEN '0' WHEN 1 THEN string(id) END")
    pages_df = with_conflicting_columns(
        spark.range(ROW_COUNT).withColumn("host", host), "hot salts Salt copy key"
    )
    return pages_df, spark.range(0, ROW_COUNT, 2).selectExpr(
        "string(id) AS site", "-id AS note"
    )


@pytest.mark.parametrize("how", ["left", "left_anti"])
def test_salted_join_matches_plain_join(shuffling, how):
    pages_df, lookup_df = pages_and_notes(shuffling)
    pages_df = pages_df.union(pages_df.where("id < 9"))
    expected_df = pages_df.join(lookup_df, col("host") == col("site"), how).drop("site")
    result_df = join_lookup(pages_df, col("host"), lookup_df, how)
    assert result_df.columns == expected_df.columns
    assert collect_sorted_rows(result_df) == collect_sorted_rows(expected_df)


def test_hot_and_null_keys_are_spread_across_partitions(shuffling):
    pages_df, lookup_df = pages_and_notes(shuffling)
    partition_sizes_df = (
        join_lookup(pages_df, col("host"), lookup_df)
        .groupBy(spark_partition_id())
        .count()
    )
    assert max(size for _, size in collect_rows(partition_sizes_df)) < ROW_COUNT / 6


def test_empty_tables(shuffling):
    pages_df, lookup_df = pages_and_notes(shuffling)
    assert join_lookup(pages_df.limit(0), col("host"), lookup_df.limit(0)).isEmpty()
