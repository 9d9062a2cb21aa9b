"""Tests that approximate queries match exact results within their error bounds."""

import re
from collections import Counter, defaultdict
from itertools import combinations
from math import ceil, floor
from random import Random

import pytest
from pyspark.sql.functions import col, lit, when

from tests.support import make_df, collect_rows, run_sql, make_snapshot, parse_utc
from viewtide.operators import similarity, sketches
from viewtide.queries import estimates
from viewtide.queries.sql import with_common_tables


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def run_reference_sql(data_dir, query):
    return collect_rows(run_sql(data_dir, with_common_tables(query)))


def assert_counts_are_close(estimated, exact):
    """Assert that counts match within tolerance. Each row has two keys followed by two counts."""
    assert len(estimated) == len(exact)
    estimates_by_key = {row[:2]: row[2:] for row in estimated}
    for row in exact:
        for estimate, count in zip(estimates_by_key[row[:2]], row[2:], strict=True):
            assert estimate == pytest.approx(count, rel=0.05, abs=2 if count else 0)


def compute_similar_pairs(streamers_by_game):
    eligible_games = sorted(
        game for game, streamers in streamers_by_game.items() if len(streamers) >= 5
    )
    pairs = (
        (a, b, streamers_by_game[a], streamers_by_game[b])
        for a, b in combinations(eligible_games, 2)
    )
    return [
        (a, b, len(left & right), len(left & right) / len(left | right))
        for a, b, left, right in pairs
        if 5 * len(left & right) >= len(left | right)
    ]


def test_game_reach(spark, data_dir):
    query = """
        SELECT period, game_id, count(DISTINCT user_id), count(DISTINCT stream_id)
        FROM period_rows GROUP BY ALL"""
    estimated = collect_rows(estimates.approx_game_reach(spark, data_dir))
    assert_counts_are_close(estimated, run_reference_sql(data_dir, query))


def test_rolling_streamers(spark, data_dir):
    query = """
        WITH active AS (
            SELECT DISTINCT timestamp::DATE AS day, language, user_id
            FROM clean WHERE user_id NOT NULL
        )
        SELECT
            cell.day, cell.language,
            count(*) FILTER (active.day = cell.day), count(DISTINCT user_id)
        FROM (SELECT DISTINCT day, language FROM active) AS cell
        JOIN active ON active.language IS NOT DISTINCT FROM cell.language
            AND active.day BETWEEN cell.day - 6 AND cell.day
        GROUP BY ALL"""
    estimated = collect_rows(estimates.approx_rolling_streamers(spark, data_dir))
    assert_counts_are_close(estimated, run_reference_sql(data_dir, query))


def test_viewer_quantiles(spark, data_dir):
    query = """
        SELECT game_id, list(viewer_count ORDER BY viewer_count)
        FROM clean WHERE viewer_count NOT NULL GROUP BY ALL"""
    viewer_counts_by_game = dict(run_reference_sql(data_dir, query))
    estimated = collect_rows(estimates.approx_viewer_quantiles(spark, data_dir))
    assert len(estimated) == len(viewer_counts_by_game)
    for game, row_count, *values in estimated:
        assert row_count == len(viewer_counts_by_game[game])
        for quantile, value in zip((0.5, 0.9, 0.99), values, strict=True):
            min_rank = floor((quantile - 0.005) * row_count)
            max_rank = ceil((quantile + 0.005) * row_count)
            assert value in viewer_counts_by_game[game][max(min_rank - 1, 0) : max_rank]


def test_frequent_title_words(spark, data_dir):
    word_counts_by_day = defaultdict(Counter)
    for day, title in run_reference_sql(
        data_dir, "SELECT timestamp::DATE, title FROM clean WHERE title <> ''"
    ):
        word_counts_by_day[day].update(re.findall(r"[^\W_]+", title.lower()))
    estimated = collect_rows(estimates.approx_frequent_title_words(spark, data_dir))
    for day, counts in word_counts_by_day.items():
        estimates_by_word = {
            word: estimate for row_day, word, estimate in estimated if row_day == day
        }
        error_bound = 0.0025 * counts.total()
        assert {
            word for word in counts if counts[word] >= 2 * error_bound
        } <= estimates_by_word.keys()
        assert all(counts[word] >= error_bound for word in estimates_by_word)
        assert all(
            abs(estimates_by_word[word] - counts[word]) <= error_bound
            for word in estimates_by_word
        )


def test_finds_frequent_words_when_cardinality_exceeds_sketch_capacity(spark):
    row_id = col("id")
    title = (
        when(row_id % 200 == 0, "frequent")
        .when(row_id % 500 == 1, "rare")
        .otherwise(row_id.cast("string"))
    )
    titles_df = spark.range(200_000).withColumns(
        {"title": title, "timestamp": lit(parse_utc("2024-03-01"))}
    )
    ((_, word, occurrences),) = collect_rows(sketches.frequent_title_words(titles_df))
    assert (word, occurrences) == ("frequent", pytest.approx(1000, abs=500))


def test_similar_games(spark, data_dir):
    query = """
        SELECT game_id, list(user_id)
        FROM clean WHERE game_id <> '' AND user_id NOT NULL GROUP BY ALL"""
    streamers_by_game = {
        game: set(streamers) for game, streamers in run_reference_sql(data_dir, query)
    }
    actual = collect_rows(estimates.approx_similar_games(spark, data_dir))
    assert sorted(actual) == compute_similar_pairs(streamers_by_game)


def test_similar_games_with_sets_exceeding_sketch_size_and_hot_streamers(spark):
    rng = Random(5)
    streamers_by_game = {}
    for game in range(60):
        community, size = game % 6, rng.choice([3, 8, 30, 400, 700])
        streamer_ids = rng.sample(range(size * 3), size)
        streamers_by_game[str(game)] = {
            f"{community}-{streamer_id}" for streamer_id in streamer_ids
        } | {"everywhere", "all over"}
    rows = [
        make_snapshot(game_id=game, user_id=streamer)
        for game, streamers in streamers_by_game.items()
        for streamer in streamers
    ]
    expected = compute_similar_pairs(streamers_by_game)
    assert any(shared_count > 160 for _, _, shared_count, _ in expected)
    assert (
        sorted(collect_rows(similarity.similar_games(make_df(spark, rows)))) == expected
    )


@pytest.mark.parametrize(
    ("games", "size", "everywhere"), [(1000, 100, 12), (200, 600, 190)]
)
def test_streamers_shared_by_all_games_generate_no_candidate_pairs(
    spark, games, size, everywhere
):
    member_index_expr = f"id % {size}"
    members_df = spark.range(games * size).selectExpr(
        f"string(id div {size}) AS game_id",
        f"string(if({member_index_expr} < {everywhere} OR id < 2 * {size}, {member_index_expr}, id)) AS user_id",
    )
    candidates_df = similarity.candidate_pairs(members_df, similarity.MIN_SIMILARITY, 5)
    assert collect_rows(candidates_df) == [("0", size, "1", size)]
