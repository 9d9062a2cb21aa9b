"""Tests that pruning in top-k game scoring saves work without changing the results."""

import numpy as np
import pytest

from tests.events import collect_task_end_events
from tests.support import make_df, collect_rows, make_snapshot
from viewtide.models import scoring
from viewtide.models.recommendations import recommend_games


@pytest.mark.parametrize(("block_rows", "count"), [(16, 5), (4, 9), (4096, 5)])
def test_top_games_match_brute_force_scoring(spark, monkeypatch, block_rows, count):
    monkeypatch.setattr(scoring, "BLOCK_ROWS", block_rows)
    rng = np.random.default_rng(1)
    item_factors = (rng.normal(size=(120, 4)) * rng.lognormal(size=(120, 1))).astype(
        np.float32
    )
    item_factors[60:100], item_factors[100:110] = np.tile(item_factors[:4], (10, 1)), 0
    user_factors = rng.normal(size=(70, 4)).astype(np.float32)
    user_factors[0] = 0
    played = [
        rng.permutation(120)[:size].tolist() for size in [3, 0, 120, 118, *range(66)]
    ]
    games = [
        (str(item), item, factors) for item, factors in enumerate(item_factors.tolist())
    ]
    users = [
        (str(user), factors, played[user])
        for user, factors in enumerate(user_factors.tolist())
    ]

    expected = []
    for user, user_vector in enumerate(user_factors):
        unplayed = set(range(120)) - set(played[user])
        ranked = sorted(
            (-float(sum(user_vector * item_factors[item])), str(item))
            for item in unplayed
        )[:count]
        expected += [
            (str(user), rank, game, -rating)
            for rank, (rating, game) in enumerate(ranked, 1)
        ]
    actual_df = scoring.score_top_games(
        spark.createDataFrame(
            users, "user_id string, features array<float>, played array<int>"
        ),
        spark.createDataFrame(games, "game_id string, item int, features array<float>"),
        count,
    )
    actual_df = actual_df.select("user_id", "position", "game_id", "rating")
    assert sorted(collect_rows(actual_df)) == sorted(expected)


def test_longer_play_history_does_not_inflate_shuffle_size(spark, tmp_path):
    def measure_shuffle_bytes(games_per_user):
        rows = [
            make_snapshot(user_id=str(user), game_id=str((user + 7 * step**2) % 997))
            for user in range(600)
            for step in range(games_per_user)
        ]
        history_df = make_df(session, rows)
        log_dir = tmp_path / str(games_per_user)
        log_dir.mkdir()
        tasks = collect_task_end_events(
            spark, log_dir, lambda: recommend_games(history_df, sweeps=1).collect()
        )
        write_metrics = (
            task["Task Metrics"]["Shuffle Write Metrics"] for task in tasks
        )
        return sum(metrics["Shuffle Bytes Written"] for metrics in write_metrics)

    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    assert measure_shuffle_bytes(10) < 1.2 * measure_shuffle_bytes(9)
