"""Test that distributed ranking and ordering match a single-partition sort."""

from datetime import timedelta
from itertools import accumulate
from random import Random

from pyspark.sql import Window
from pyspark.sql.functions import col, dense_rank, desc

from tests.support import assert_same_table, make_df, collect_sorted_rows, parse_utc
from viewtide.operators.ordering import build_timeline, top_rows, with_dense_ranks


def test_dense_ranks_match_unpartitioned_window(spark):
    rng = Random(1)
    edge_cases = [None, 0, 0, 0, -1, -(2**63), 2**63 - 1, 2**53, 2**53 + 1]
    values = edge_cases + [
        rng.randint(-50, 50) * 10 ** rng.randint(0, 12) for _ in range(300)
    ]
    rows = [{"a": value, "b": rng.choice(values)} for value in values]
    df = make_df(spark, rows, {"a": "bigint", "b": "bigint"})
    rank_specs = {"by_a": "a", "by_b": "b"}
    expected_ranks = {
        rank_col: dense_rank().over(Window.orderBy(desc(sort_col)))
        for rank_col, sort_col in rank_specs.items()
    }
    assert_same_table(with_dense_ranks(df, rank_specs), df.withColumns(expected_ranks))


def test_top_rows_overall_and_per_group(spark):
    df = spark.range(7).select((col("id") > 0).alias("group"), "id")
    assert collect_sorted_rows(top_rows(df, 2, [desc("id")])) == [
        (True, 5, 2),
        (True, 6, 1),
    ]
    per_group_df = top_rows(df, 2, ["id"], per=["group"])
    assert collect_sorted_rows(per_group_df) == [
        (False, 0, 1),
        (True, 1, 1),
        (True, 2, 2),
    ]


def test_timeline_preserves_order_across_day_boundaries_and_gaps(spark):
    rng = Random(2)
    start = parse_utc("2024-03-01")
    events = sorted(
        (start + timedelta(hours=12 * rng.randrange(60)), key) for key in range(40)
    )
    df = make_df(
        spark,
        [{"at": ts, "key": key} for ts, key in events],
        {"at": "timestamp", "key": "bigint"},
    )
    timeline_df = build_timeline(
        df.repartition(5), "at", "key", running={"total": "key"}
    )
    keys = [key for _, key in events]
    expected = zip(
        range(1, 41), keys, [None, *keys], [*keys[1:], None], accumulate(keys)
    )
    lag_lead_cols = col("previous.key").alias("before"), col("next.key").alias("after")
    assert collect_sorted_rows(
        timeline_df.select("position", "key", *lag_lead_cols, "total")
    ) == list(expected)
