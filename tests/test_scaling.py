"""Tests for query plan scalability and data skew handling."""

from datetime import timedelta

import pytest
from pyspark.sql.functions import col, lit, spark_partition_id

from tests.support import assert_same_table, run_selected_concurrently, run_sql
from viewtide.functions.instants import shift_timestamp
from viewtide.operators import broadcasts, cleaning, streamers
from viewtide.operators.skew import salted_join
from viewtide.queries.catalog import QUERIES
from viewtide.queries.inputs import AS_OF
from viewtide.queries.sql import plain_sql
from viewtide.sources import storage

SINGLE_SCAN_QUERIES = [
    "approx_frequent_title_words",
    "approx_game_reach",
    "audience_by_hour_of_week",
    "broadcast_game_segments",
    "broadcast_summaries",
    "daily_platform_trend",
    "game_audience_concentration",
    "streamer_retention_cohorts",
    "streamer_share",
    "top_streamers_per_game",
]
QUERIES_WITH_LOOKUPS = [
    "genre_trends",
    "land_polls_resume",
    "leaderboard_history",
    "refresh_intake_ledger",
    "requested_streamer_series",
    "streamer_identity_groups",
    "tag_leaderboard",
]


@pytest.fixture
def final_plan(spark, awkward_dir, capsys):
    """Return a function that runs a query and returns its final adaptive physical plan."""
    session = spark.newSession()
    session.conf.set("spark.sql.maxMetadataStringLength", "1000")

    def get_final_plan(name):
        result_df = QUERIES[name](session, awkward_dir)
        result_df.collect()
        result_df.explain()
        return capsys.readouterr().out.rpartition("== Initial Plan ==")[0]

    return get_final_plan


@pytest.fixture(scope="module")
def without_broadcasts(request, spark, awkward_dir):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.crossJoin.enabled", "false")
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(storage, "fits_broadcast", lambda *_: False)
        return run_selected_concurrently(
            request,
            "query",
            lambda query: QUERIES[query](session, awkward_dir).toArrow(),
        )


@pytest.mark.parametrize("name", SINGLE_SCAN_QUERIES)
def test_plan_has_single_scan_and_no_python_udfs_or_cross_joins(final_plan, name):
    plan = final_plan(name)
    assert plan.count("FileScan") == 1
    assert not any(node in plan for node in ("EvalPython", "Cartesian", "NestedLoop"))


def test_scan_uses_predicate_pushdown_and_column_pruning(final_plan):
    plan = final_plan("viewer_series")
    assert "GreaterThanOrEqual(timestamp," in plan
    assert (
        "ReadSchema: struct<viewer_count:bigint,started_at:string,timestamp:timestamp>"
        in plan
    )


def test_top_n_limit_is_applied_before_the_shuffle(final_plan):
    assert "row_number(), 10, Partial" in final_plan("top_streamers_per_game")


def test_each_page_is_parsed_once(final_plan):
    assert final_plan("flatten_pages").count("StructField(misfit") == 1


@pytest.mark.parametrize("query", QUERIES_WITH_LOOKUPS)
def test_results_match_when_lookups_are_too_large_to_broadcast(
    query, without_broadcasts, awkward_dir
):
    assert_same_table(
        without_broadcasts[query].result(), run_sql(awkward_dir, plain_sql(query))
    )


@pytest.mark.parametrize(
    "reduce",
    [broadcasts.audience_curves, cleaning.dedupe_snapshots, streamers.name_sightings],
)
def test_hot_key_is_partially_aggregated_per_poll_without_a_window(
    spark, capsys, reduce
):
    poll_ts = shift_timestamp(lit(AS_OF), timedelta(minutes=15), col("id") % 4)
    string_cols = dict.fromkeys(
        ("stream_id", "user_id", "user_name", "game_id"), lit("hot")
    )
    timestamp_cols = dict.fromkeys(("timestamp", "started_at", "landed_at"), poll_ts)
    skewed_df = spark.range(50_000).withColumns(
        {**string_cols, **timestamp_cols, "viewer_count": col("id")}
    )
    reduced_df = reduce(skewed_df)
    reduced_df.explain()
    plan = capsys.readouterr().out
    assert "partial_" in plan.rpartition("Exchange")[2]
    assert "Window" not in plan
    assert reduced_df.count() == 4


def test_salted_join_distributes_hot_key_without_aqe(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    skewed_df = session.range(8000).withColumn("key", lit(0).cast("long"))
    joined_df = salted_join(
        storage.checkpointed(skewed_df), session.range(1).toDF("key"), "key", "id"
    )
    partition_sizes = [
        row["count"]
        for row in joined_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 8000
    assert max(partition_sizes) < 2500
