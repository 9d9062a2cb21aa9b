"""Operator tests with hand-computed results, independent of the code and its reference SQL."""

from datetime import timedelta

import pytest

from tests.support import (
    make_df,
    collect_rows,
    make_snapshot,
    collect_sorted_rows,
    parse_utc,
)
from viewtide.operators import audits, broadcasts, corrections, drift, games, series
from viewtide.operators.cleaning import clean
from viewtide.schemas import POLLER_RUN, REFRESH_RUN

START = parse_utc("2024-03-10")
DAY = 24 * 60


def at(minutes):
    return START + timedelta(minutes=minutes)


def make_snapshot_at(minutes, viewers=10, delay=5, **overrides):
    timestamps = {"timestamp": at(minutes), "landed_at": at(minutes + delay)}
    return (
        make_snapshot(started_at=START.isoformat(), viewer_count=viewers, **timestamps)
        | overrides
    )


def make_refresh_runs_df(spark, *minute_offsets, failed=()):
    rows = [
        {"run_id": run_id, "run_at": at(minutes), "succeeded": run_id not in failed}
        for run_id, minutes in enumerate(minute_offsets)
    ]
    return make_df(spark, rows, REFRESH_RUN)


def test_leaderboard_history(spark):
    rows = [
        make_snapshot_at(0, 8, game_id="a"),
        make_snapshot_at(0, 4, game_id="b"),
        make_snapshot_at(15, 10, 100, game_id="b"),
    ]
    runs_df = make_refresh_runs_df(spark, 60, 90, 120, 7 * DAY + 15, failed=[1])
    assert collect_sorted_rows(
        audits.leaderboard_history(make_df(spark, rows), runs_df)
    ) == [
        (0, 1, "a", 2, None),
        (0, 2, "b", 1, None),
        (2, 1, "b", 4, 2),
        (2, 2, "a", 2, 1),
        (3, 1, "b", 3, 1),
    ]


def test_audit_refresh_row_counts(spark):
    rows = [
        make_snapshot_at(0),
        make_snapshot_at(0, started_at="never"),
        make_snapshot_at(0, delay=70),
        make_snapshot_at(90),
    ]
    rows += [make_snapshot_at(-8 * DAY, delay=8 * DAY + 120), make_snapshot_at(200)]
    audit_df = audits.audit_refresh_row_counts(
        make_df(spark, rows), make_refresh_runs_df(spark, 60, 100, 120, failed=[1])
    )
    assert collect_sorted_rows(audit_df) == [
        (0, at(60), 2, 2, 1, 0, 1),
        (2, at(120), 3, 2, 2, 1, 3),
    ]


def test_poll_coverage(spark):
    poll_log = [(0, 200), (31, 500), (45, 200), (60, 200), (61, 200), (75, 200)]
    run_rows = [
        {"poll_ts": at(minutes), "status_code": code} for minutes, code in poll_log
    ]
    runs_df = make_df(spark, run_rows, POLLER_RUN)
    snapshots_df = make_df(
        spark,
        [
            make_snapshot_at(0, delay=15),
            make_snapshot_at(60),
            make_snapshot_at(75, delay=16),
        ],
    )
    statuses = [
        row[-1]
        for row in collect_sorted_rows(audits.poll_coverage(snapshots_df, runs_df))
    ]
    assert statuses == ["ok", "not_run", "failed", "no_rows", "doubled", "late"]


def test_landing_delays(spark):
    snapshots_df = make_df(
        spark,
        [
            make_snapshot_at(0, 4, 15),
            make_snapshot_at(0, 6, 16),
            make_snapshot_at(0, 20, 61),
            make_snapshot_at(0, None, 61),
        ],
    )
    assert collect_sorted_rows(audits.landing_delays(snapshots_df, [15, 60])) == [
        (15, 3, 0.75, 7),
        (60, 2, 0.5, 5),
    ]


def test_corrected_hours(spark):
    snapshots_df = make_df(
        spark,
        [
            make_snapshot_at(0, 10),
            make_snapshot_at(0, 12),
            make_snapshot_at(30, 7),
            make_snapshot_at(300, 8),
        ],
    )
    assert collect_rows(corrections.corrected_game_hours(snapshots_df)) == [
        ("g1", 9.25, 6 + 7 + 2)
    ]


def test_audience_concentration(spark):
    rows = [
        make_snapshot_at(0, viewers, user_id=user_id)
        for user_id, viewers in zip("aabcd", [1, 3, 3, 2, 1])
    ]
    actual = collect_rows(games.audience_concentration(make_df(spark, rows)))
    assert actual == [("g1", 4, 0.4, 2, pytest.approx((1 + 2 + 3 + 1 + 2 + 1) / 40))]


def test_gap_filled_series(spark):
    snapshots_df = make_df(
        spark,
        [make_snapshot_at(0, 4), make_snapshot_at(1, 8), make_snapshot_at(45, 24)],
    )
    actual = [
        row[1:] for row in collect_sorted_rows(series.gap_filled_series(snapshots_df))
    ]
    assert actual == [(2, 6, 6), (0, 12, 9), (0, 18, 12), (1, 24, 15)]


def test_audience_ramp_up(spark):
    rows = [
        make_snapshot_at(1, 5),
        make_snapshot_at(16, 10),
        make_snapshot_at(16, 9),
        make_snapshot_at(14, 100, stream_id="s2"),
    ]
    actual = collect_sorted_rows(
        broadcasts.compute_audience_ramp_up(clean(make_df(spark, rows)))
    )
    assert actual == [(0, 2, 52.5, 0.75), (15, 1, 10, 1)]


def test_value_drift(spark):
    languages_by_day = {0: ["en", "en", "de", None], 2: ["en", ""], 3: ["de"]}
    rows = [
        make_snapshot_at(day * DAY, language=language)
        for day, languages in languages_by_day.items()
        for language in languages
    ]
    actual = [
        row[2:]
        for row in collect_sorted_rows(
            drift.value_drift(make_df(spark, rows), ["language"])
        )
    ]
    assert actual == [(4, 1, 0, 2, None), (2, 0, 1, 2, 0.5), (1, 0, 0, 1, 1)]
