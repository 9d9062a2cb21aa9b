"""The models beat simple baselines on held-out data, and cannot see that data."""

from collections import Counter, defaultdict
from datetime import timedelta
from random import Random

import numpy as np
import pytest

from tests.awkward import generate_edge_case_tables
from tests.support import (
    assert_same_table,
    make_df,
    collect_rows,
    run_sql,
    make_snapshot,
    parse_utc,
    write_dataset,
)
from viewtide.models import (
    forecast,
    inflation,
    peaks,
    recommendations,
    returns,
    segments,
)
from viewtide.operators.cleaning import clean
from viewtide.queries import models
from viewtide.queries.inputs import TRAINING_CUTOFF
from viewtide.queries.sql import with_common_tables

POLL_INTERVAL = timedelta(minutes=15)


def run_reference_sql(data_dir, statement):
    return collect_rows(run_sql(data_dir, with_common_tables(statement)))


def compute_rmsle(predicted, actual):
    return np.sqrt(np.mean((np.log1p(predicted) - np.log1p(actual)) ** 2))


@pytest.mark.parametrize("dataset", ["sample_dir", "awkward_dir"])
def test_lift_is_the_minimum_of_the_ridge_regression(spark, request, dataset):
    data_dir = request.getfixturevalue(dataset)
    statement = """
        SELECT 'user ' || user_id, game_id, avg(ln(1 + viewer_count))
        FROM clean WHERE user_id NOT NULL AND game_id <> '' AND viewer_count >= 0 GROUP BY ALL"""
    users, games, levels = zip(*run_reference_sql(data_dir, statement), strict=True)
    index = {name: place for place, name in enumerate({*users, *games})}
    design = np.zeros((len(levels), len(index)))
    for row, pair in enumerate(zip(users, games, strict=True)):
        design[row, [index[name] for name in pair]] = 1
    centred = np.array(levels) - np.mean(levels)
    effects = np.linalg.solve(
        design.T @ design + np.eye(len(index)), design.T @ centred
    )

    found = collect_rows(models.game_audience_lift(spark, data_dir))
    assert {game: streamers for game, streamers, _ in found} == Counter(games)
    expected = {game: np.exp(effects[index[game]]) for game in games}
    assert {game: lift for game, _, lift in found} == pytest.approx(expected, rel=1e-7)


def test_forecast_beats_repeating_the_day_before(spark, sample_dir):
    statement = """
        SELECT language, date_trunc('hour', timestamp), sum(viewer_count) / 4
        FROM clean WHERE viewer_count > 0 GROUP BY ALL"""
    hours = Counter(
        {
            (language, at): value
            for language, at, value in run_reference_sql(sample_dir, statement)
        }
    )
    found = collect_rows(models.forecast_language_audience(spark, sample_dir))
    actual = [hours[language, at] for language, at, _ in found]
    day_before = [hours[language, at - timedelta(days=1)] for language, at, _ in found]
    assert set(Counter(language for language, *_ in found).values()) == {24}
    assert compute_rmsle([value for *_, value in found], actual) < 0.8 * compute_rmsle(
        day_before, actual
    )


def test_forecast_sees_through_missed_and_doubled_polls(spark):
    day = parse_utc("2024-03-12")
    polls = [day - POLL_INTERVAL * step for step in range(1, 193) if step % 7]
    polls += [poll + timedelta(seconds=5) for poll in polls[::5]]
    rows = [make_snapshot(timestamp=poll, viewer_count=100) for poll in polls]
    rows += [
        make_snapshot(timestamp=polls[0], language=name, viewer_count=None)
        for name in ("", None)
    ]
    found = collect_rows(forecast.forecast_language_audience(make_df(spark, rows), day))
    assert len(found) == 48
    assert all(
        value == pytest.approx(100 if language else 0) for language, _, value in found
    )


def test_predicted_peaks_beat_the_first_count(spark, sample_dir):
    statement = """
        SELECT
            stream_id, first(viewer_count ORDER BY timestamp, viewer_count DESC), max(viewer_count)
        FROM clean WHERE stream_id NOT NULL AND viewer_count >= 0
        GROUP BY ALL HAVING min(timestamp) >= DATE '2024-03-10'"""
    streams, firsts, actual = zip(
        *sorted(run_reference_sql(sample_dir, statement)), strict=True
    )
    found = sorted(collect_rows(models.predict_broadcast_peak(spark, sample_dir)))
    assert [row[:2] for row in found] == list(zip(streams, firsts, strict=True))
    assert all(peak >= first for _, first, peak in found)
    assert compute_rmsle([peak for *_, peak in found], actual) <= 0.75 * compute_rmsle(
        firsts, actual
    )


def test_return_chances_rank_well_and_are_calibrated(spark, sample_dir):
    statement = """
        SELECT
            user_id,
            count(DISTINCT day) FILTER (day < '2024-03-10') AS days,
            max(day) >= '2024-03-10'
        FROM (SELECT user_id, timestamp::DATE AS day FROM clean WHERE user_id NOT NULL)
        GROUP BY user_id HAVING days > 0"""
    truth = sorted(run_reference_sql(sample_dir, statement))
    found = sorted(collect_rows(models.predict_streamer_return(spark, sample_dir)))
    assert [row[:2] for row in found] == [row[:2] for row in truth]
    chance, returned = (np.array([row[2] for row in rows]) for rows in (found, truth))
    margins = chance[returned][:, None] - chance[~returned]
    assert np.mean(np.sign(margins) + 1) / 2 >= 0.6
    assert chance.mean() == pytest.approx(returned.mean(), abs=0.05)


def test_without_history_the_models_fall_back_on_the_obvious(spark):
    newcomer = clean(
        make_df(spark, [make_snapshot(timestamp=TRAINING_CUTOFF - POLL_INTERVAL)])
    )
    chances = returns.predict_streamer_return(newcomer, TRAINING_CUTOFF)
    predicted = peaks.predict_broadcast_peak(newcomer, TRAINING_CUTOFF - POLL_INTERVAL)
    assert collect_rows(chances) == [("u1", 1, 0.5)]
    assert collect_rows(predicted) == [("s1", 10, pytest.approx(10))]
    assert collect_rows(segments.cluster_streamers(newcomer)) == [
        ("u1", 10.0, 1, 1, 1, 0)
    ]


@pytest.mark.parametrize("dataset", ["sample_dir", "awkward_dir"])
def test_segments_are_tight_and_stable(spark, request, dataset):
    data_dir = request.getfixturevalue(dataset)
    statement = """
        SELECT
            user_id, avg(viewer_count) AS avg_viewers, count(DISTINCT timestamp) AS polls,
            count(DISTINCT timestamp::DATE) AS active_days, count(DISTINCT game_id) AS games
        FROM clean WHERE user_id NOT NULL AND viewer_count >= 0 GROUP BY ALL"""
    result = models.cluster_streamers(spark, data_dir).toArrow()
    traits = run_sql(data_dir, with_common_tables(statement))
    assert_same_table(result.drop_columns("segment"), traits)

    by_polls = sorted(collect_rows(result), key=lambda row: (row[2], row[0]))
    logs = np.log1p([row[1:5] for row in by_polls])
    points = (logs - logs.mean(axis=0)) / logs.std(axis=0)
    segment = np.array([row[5] for row in by_polls])
    groups = [points[segment == number] for number in range(6)]
    means = np.array([group.mean(axis=0) for group in groups])

    def spread(parts):
        return sum(((part - part.mean(axis=0)) ** 2).sum() for part in parts)

    assert spread(groups) <= spread(np.array_split(points, 6))
    assert (
        np.mean(((points[:, None] - means) ** 2).sum(axis=2).argmin(axis=1) == segment)
        >= 0.95
    )


def get_played_and_new_games(data_dir):
    statement = """
        SELECT user_id, game_id, min(timestamp) < DATE '2024-03-10'
        FROM clean WHERE user_id NOT NULL AND game_id <> '' GROUP BY ALL"""
    played = defaultdict(set)
    taken_up = defaultdict(set)
    for user, game, is_history in run_reference_sql(data_dir, statement):
        (played if is_history else taken_up)[user].add(game)
    return played, taken_up


def get_validated_recommendations(spark, data_dir, played):
    """Return each user's suggested games, after checking the shape of every list."""
    lists = defaultdict(list)
    for user, *entry in sorted(collect_rows(models.recommend_games(spark, data_dir))):
        lists[user].append(entry)
    known = set().union(*played.values())
    for user, games in played.items():
        positions, suggested, scores = (
            [entry[n] for entry in lists[user]] for n in range(3)
        )
        assert positions == list(range(1, min(10, len(known - games)) + 1))
        assert len(set(suggested) & (known - games)) == len(positions)
        assert scores == sorted(scores, reverse=True)
    return {user: {game for _, game, _ in entries} for user, entries in lists.items()}


def test_recommendations_beat_popularity(spark, sample_dir):
    played, taken_up = get_played_and_new_games(sample_dir)
    suggested = get_validated_recommendations(spark, sample_dir, played)
    streamers = Counter(game for games in played.values() for game in games)
    chart = sorted(streamers, key=lambda game: (-streamers[game], game))
    popular = {
        user: [game for game in chart if game not in played[user]][:10]
        for user in played
    }

    def hits(lists):
        return sum(not taken_up[user].isdisjoint(lists[user]) for user in played)

    assert hits(suggested) > 1.2 * hits(popular)


def test_streamers_who_played_nearly_everything_get_what_is_left(spark, awkward_dir):
    played, _ = get_played_and_new_games(awkward_dir)
    assert (
        min(
            map(len, get_validated_recommendations(spark, awkward_dir, played).values())
        )
        < 10
    )


def test_a_related_game_comes_before_a_more_popular_one(spark):
    careers = (
        [["niche", "sequel"]] * 3 + [["hit"]] * 4 + [[f"other {n}"] for n in range(10)]
    )
    rows = [
        make_snapshot(user_id=str(user), game_id=game)
        for user, games in enumerate([["niche"], *careers])
        for game in games
    ]
    found = recommendations.recommend_games(make_df(spark, rows), suggestions=2)
    assert [row[2] for row in sorted(collect_rows(found)) if row[0] == "0"] == [
        "sequel",
        "hit",
    ]


def test_every_related_game_can_be_recommended(spark):
    scene, others = (
        [f"{kind} {number}" for number in range(30)] for kind in ("scene", "other")
    )
    careers = [scene[:22], *[scene] * 5, *[others] * 9]
    rows = [
        make_snapshot(user_id=str(user), game_id=game)
        for user, games in enumerate(careers)
        for game in games
    ]
    found = recommendations.recommend_games(make_df(spark, rows), suggestions=8)
    assert {row[2] for row in collect_rows(found) if row[0] == "0"} == set(scene[22:])


@pytest.mark.parametrize(
    ("module", "query"),
    [("segments", "cluster_streamers"), ("lift", "game_audience_lift")],
)
def test_fit_that_does_not_converge_is_an_error(
    spark, awkward_dir, monkeypatch, module, query
):
    monkeypatch.setattr(f"viewtide.models.{module}.MAX_STEPS", 1)
    with pytest.raises(ArithmeticError, match="did not converge"):
        getattr(models, query)(spark, awkward_dir)


def test_short_lists_are_the_start_of_a_ranking_of_all_games(spark):
    random = Random(9)
    rows = [
        make_snapshot(user_id=str(user), game_id=str(int(random.expovariate(1 / 20))))
        for user in range(60)
        for _ in range(random.randint(1, 5))
    ]
    short, full = (
        recommendations.recommend_games(make_df(spark, rows), size) for size in (5, 500)
    )
    assert_same_table(short, full.where("position <= 5"))


def test_genres_from_titles_beat_the_most_common_genre(spark, sample_dir):
    statement = """
        SELECT title, min(genres[1]) FROM clean LEFT JOIN game_catalog USING (game_id)
        WHERE title <> '' GROUP BY ALL HAVING min(timestamp) >= DATE '2024-03-10'"""
    truth = dict(run_reference_sql(sample_dir, statement))
    found = collect_rows(models.classify_title_genre(spark, sample_dir))
    assert sorted(title for title, _ in found) == sorted(truth)
    assert all(genre for _, genre in found)
    genres = Counter(filter(None, truth.values()))
    right = sum(genre == truth[title] for title, genre in found)
    assert right >= max(genres.values()) + 0.15 * genres.total()


@pytest.mark.parametrize(
    ("labelled", "genres"), [(True, ["Board", "Shooter"]), (False, [None, None])]
)
def test_genre_depends_on_the_whole_title_and_not_on_its_game(
    spark, tmp_path, labelled, genres
):
    early = TRAINING_CUTOFF - POLL_INTERVAL
    rows = [
        make_snapshot(timestamp=early, game_id="1", title=f"Gambit {n}")
        for n in range(4)
    ]
    rows += [
        make_snapshot(timestamp=early, game_id="2", title=f"headshots {n}")
        for n in range(5)
    ]
    rows += [
        make_snapshot(game_id="2", title="a " * 3000 + "gambit!"),
        make_snapshot(game_id="1", title="🎮"),
    ]
    catalog = [
        {"game_id": "1", "genres": ["Board"]},
        {"game_id": "2", "genres": ["Shooter"]},
    ]
    tables = {"stream_snapshots": rows, "game_catalog": catalog if labelled else []}
    found = models.classify_title_genre(spark, write_dataset(tmp_path, tables))
    assert [genre for _, genre in sorted(collect_rows(found))] == genres


@pytest.mark.parametrize(
    "model",
    [
        models.forecast_language_audience,
        models.predict_broadcast_peak,
        models.predict_streamer_return,
        models.recommend_games,
    ],
)
def test_later_rows_do_not_affect_predictions(spark, tmp_path, model):
    past = [
        *generate_edge_case_tables()["stream_snapshots"],
        make_snapshot(stream_id="new", user_id="7"),
    ]
    unheard_of = {"viewer_count": 10**6, "language": "xx", "game_id": "x"}
    future = [
        row | unheard_of | {"timestamp": parse_utc("2024-03-14")} for row in past[-200:]
    ]
    without = model(
        spark, write_dataset(tmp_path / "past", {"stream_snapshots": past})
    ).toArrow()
    with_future = model(
        spark, write_dataset(tmp_path / "all", {"stream_snapshots": past + future})
    )
    assert without.num_rows > 0
    assert_same_table(with_future, without)


def test_bought_audiences_are_flagged_and_earned_ones_are_not(spark):
    random = Random(6)

    def lively(level, polls):
        return [round(level * random.uniform(0.85, 1.15)) for _ in range(polls)]

    # All curves are made up for the test.
    curves = {
        "flat": [1000 + random.randint(-3, 3) for _ in range(12)],
        "switched on and off": lively(8, 5) + lively(600, 1) * 6 + lively(8, 4),
        "warming up": [5, 400, *lively(900, 15)],
        "raided": [*lively(8, 6), 900, 540, 320, 190, 120, 70, 40],
        "tiny": [2] * 30,
        "glitch": [*lively(500, 6), 0, None, -1, *lively(500, 6)],
        "seen once": [5000],
    }
    rows = [
        make_snapshot(
            stream_id=name,
            timestamp=TRAINING_CUTOFF + POLL_INTERVAL * step,
            viewer_count=viewers,
        )
        for name, curve in curves.items()
        for step, viewers in enumerate(curve)
    ]
    scored = inflation.score_broadcasts(make_df(spark, rows * 2))
    found = collect_rows(scored.select("stream_id", "score", "flagged"))
    assert sorted(name for name, *_ in found) == sorted(curves)
    assert all(0 <= score <= 1 for _, score, _ in found)
    assert {name for name, _, flagged in found if flagged} == {
        "flat",
        "switched on and off",
    }


def test_audiences_planted_in_real_broadcasts_are_found(spark, sample_dir):
    statement = """
        SELECT list(viewers ORDER BY timestamp) FROM (
            SELECT stream_id, timestamp, max(viewer_count) AS viewers
            FROM clean WHERE stream_id NOT NULL AND viewer_count >= 0 GROUP BY ALL
        ) GROUP BY stream_id HAVING count(*) >= 12"""
    # The bought viewers are made up for the test: their share in each third of a broadcast.
    plans = {
        "steady": [1, 1, 1],
        "switched": [0, 1, 0],
        "batches": [1, 2, 3],
        "back": [1, 0, 1],
    }
    rows = [
        make_snapshot(
            stream_id=f"{name} {number}",
            timestamp=TRAINING_CUTOFF + POLL_INTERVAL * step,
            viewer_count=viewers
            + plan[3 * step // len(curve)] * (100 + 6 * max(curve)),
        )
        for number, (curve,) in enumerate(run_reference_sql(sample_dir, statement))
        for name, plan in plans.items()
        for step, viewers in enumerate(curve)
    ]
    found = collect_rows(
        inflation.score_broadcasts(make_df(spark, rows)).select("stream_id", "flagged")
    )
    recall = {
        name: np.mean([flag for own, flag in found if name in own]) for name in plans
    }
    assert min(recall.values()) >= 0.9, recall


def test_few_ordinary_broadcasts_are_flagged(spark, sample_dir):
    flags = collect_rows(
        models.detect_inflated_audiences(spark, sample_dir).select("flagged")
    )
    assert np.mean(flags) < 0.005
