"""Tests for refresh and backfill: late data, replays, failure recovery and as-of time changes."""

import os
from datetime import date, timedelta

import pytest
from pyspark.sql.functions import col, day

from tests import golden
from tests.support import (
    get_parquet_mtimes,
    delete_last_commits,
    make_df,
    collect_rows,
    make_snapshot,
    collect_sorted_rows,
    parse_utc,
    write_parquet_file,
)
from viewtide import Dashboard, Period, backfill, refresh
from viewtide.operators import totals
from viewtide.operators.cleaning import strict_rules
from viewtide.plans.refresh import dataset_report, reconcile
from viewtide.sources import tables
from viewtide.streaming import layers
from viewtide.streaming.profiles import read_profiles, update_profiles


@pytest.fixture
def landing(tmp_path):
    write_parquet_file(
        tmp_path / "landing/2024/1/30/first.parquet", golden.ON_TIME_ROWS
    )
    return tmp_path / "landing"


def get_latest_chess_metrics(warehouse):
    gold_df = warehouse.read(tables.GOLD).where(
        col("timestamp") == parse_utc("2024-01-30 11:45")
    )
    return collect_rows(
        gold_df.where("game_id = 'g1'").select("total_streamers", "total_viewer_count")
    )


def test_late_row_updates_its_aggregate_and_replays_are_idempotent(warehouse, landing):
    refresh(warehouse, str(landing), golden.AS_OF, views=[tables.UNIQUE_STREAMERS])
    assert get_latest_chess_metrics(warehouse) == [(1, 20)]
    unaffected_mtimes = get_parquet_mtimes(
        f"{warehouse.path(tables.GOLD)}/poll_date=2024-01-25"
    )

    write_parquet_file(landing / "2024/1/30/late.parquet", [golden.LATE_ROW])
    os.utime(landing / "2024/1/30/late.parquet", (1e9, 1e9))
    refresh(warehouse, str(landing), golden.AS_OF, views=[])
    delete_last_commits(warehouse.root)
    refresh(warehouse, str(landing), golden.AS_OF)

    assert get_latest_chess_metrics(warehouse) == [(2, 24)]
    assert unaffected_mtimes
    assert (
        unaffected_mtimes.items()
        <= get_parquet_mtimes(warehouse.path(tables.GOLD)).items()
    )
    counts = {name: count for name, count, _ in collect_rows(dataset_report(warehouse))}
    assert len(counts) == 14
    expected = {"bronze": 9, "silver": 8, "gold_game_metrics": 7, "unique_streamers": 6}
    assert expected.items() <= counts.items()
    failures_df = warehouse.read(tables.EXPECTATION_COUNTS).where("failed > 0")
    assert collect_rows(failures_df) == [
        ("valid_started_at_timestamp", 6, 1, date(2024, 1, 30))
    ]


def test_advancing_as_of_updates_views_without_rewriting_tables(warehouse, landing):
    views = [tables.TOP_GAMES[Period.HOUR], tables.PERIOD_METRICS[Period.HOUR]]
    refresh(warehouse, str(landing), golden.AS_OF, views=views)
    mtimes_before = [
        get_parquet_mtimes(warehouse.path(table)) for table in tables.DATASETS[:3]
    ]

    refresh(warehouse, str(landing), golden.AS_OF + timedelta(days=30), views=views)

    assert [collect_rows(warehouse.read(view)) for view in views] == [
        [],
        [(None, 0, 0, None)],
    ]
    assert [
        get_parquet_mtimes(warehouse.path(table)) for table in tables.DATASETS[:3]
    ] == mtimes_before


def test_interrupted_refresh_resumes_on_next_run(warehouse, landing):
    layers.refresh_bronze(warehouse, str(landing), golden.AS_OF)
    write_parquet_file(landing / "late.parquet", [golden.LATE_ROW])
    refresh(warehouse, str(landing), golden.AS_OF, views=[tables.LATEST_METRICS])
    assert collect_rows(warehouse.read(tables.LATEST_METRICS)) == [(60, 4, 3)]


def test_incremental_jobs_can_stream_from_silver(warehouse, landing):
    for name in ("first.parquet", "second.parquet"):
        write_parquet_file(landing / name, [golden.LATE_ROW])
        refresh(warehouse, str(landing), golden.AS_OF, views=[])
        update_profiles(warehouse, warehouse.read_appended(tables.SILVER))
    profiles_df = read_profiles(warehouse).select("user_name", "observations")
    assert dict(collect_rows(profiles_df)) == {"Ann": 3, "andy": 2, "Bo": 2, "Flo": 1}


def test_reconcile_flags_dates_with_missing_or_unprocessed_rows(warehouse, landing):
    refresh(warehouse, str(landing), golden.AS_OF, views=[])
    for file in get_parquet_mtimes(
        f"{warehouse.path(tables.GOLD)}/poll_date=2024-01-25"
    ):
        file.unlink()
    write_parquet_file(landing / "late.parquet", [golden.LATE_ROW])
    layers.refresh_bronze(warehouse, str(landing), golden.AS_OF)
    consistency_by_day = collect_sorted_rows(
        reconcile(warehouse).select(day("poll_date"), "consistent")
    )
    assert consistency_by_day == [(23, True), (25, False), (30, False)]


def test_rules_cutoff_and_poll_interval_are_configurable(warehouse, landing):
    weekly_view = tables.PERIOD_METRICS[Period.WEEK]
    options = {"rules": strict_rules(), "ingest_days": 365, "poll_minutes": 60}
    refresh(warehouse, str(landing), golden.AS_OF, views=[weekly_view], **options)
    names = {
        name
        for (name,) in collect_rows(warehouse.read(tables.SILVER).select("user_name"))
    }
    assert names == {"Ann", "Ann_tv", "Bo", "Flo", "Gus"}
    assert collect_rows(warehouse.read(weekly_view)) == [(110, 5, 2, 110)]


def test_cutoff_uses_as_of_time_of_the_ingesting_refresh(warehouse, landing):
    refresh(warehouse, str(landing), golden.AS_OF, views=[])
    expired_row = make_snapshot(timestamp=parse_utc("2024-01-25 09:00"))
    write_parquet_file(landing / "late.parquet", [expired_row, golden.LATE_ROW])
    refresh(warehouse, str(landing), golden.AS_OF + timedelta(days=3), views=[])
    daily_totals_df = (
        warehouse.read(tables.GOLD).groupBy(day("poll_date")).sum("total_viewer_count")
    )
    assert collect_sorted_rows(daily_totals_df) == [(23, 8), (25, 40), (30, 76)]


def test_landing_partitions_before_cutoff_are_pruned(warehouse, tmp_path):
    landing = tmp_path / "landing"
    for old_partition in (
        "2023/month=12/day=31",
        "2024/month=1/day=31",
        "2024/month=2/day=25",
    ):
        (landing / f"year={old_partition}").mkdir(parents=True)
        # This file is corrupted on purpose: reading it would fail the refresh.
        (landing / f"year={old_partition}/rows.parquet").write_bytes(b"PAR1")
    refresh(warehouse, str(landing), parse_utc("2030-01-01"), views=[])

    subdirs = [
        "year=2024/month=2/day=26",
        "year=2024/month=3/day=5",
        "year=2025",
        "by [hand], {1}",
    ]
    for count, subdir in enumerate(subdirs, start=1):
        write_parquet_file(
            landing / subdir / "rows.parquet",
            [make_snapshot(timestamp=parse_utc("2024-02-27"))],
        )
        os.utime(landing / subdir / "rows.parquet", (1e9, 1e9))
        layers.refresh_bronze(warehouse, str(landing), parse_utc("2024-03-05"))
        assert warehouse.read(tables.BRONZE).count() == count


def test_latest_metrics_scan_only_the_latest_partition(
    warehouse, landing, monkeypatch, capsys
):
    latest_metrics = totals.latest_metrics

    def explain_latest_metrics(gold_df):
        latest_metrics(gold_df).explain("formatted")
        return latest_metrics(gold_df)

    monkeypatch.setattr(totals, "latest_metrics", explain_latest_metrics)
    refresh(warehouse, str(landing), golden.AS_OF, views=[tables.LATEST_METRICS])
    plan = capsys.readouterr().out
    assert plan.count("ReadSchema") == plan.count(" = 2024-01-30)]") > 0


def test_view_replacement_is_atomic_for_dashboard_readers(
    warehouse, landing, monkeypatch
):
    def fail_after_partial_write(table, subdir, df):
        df.limit(1).write.parquet(f"{warehouse.path(table)}/{subdir}")
        raise OSError("storage is unavailable")

    views = [tables.TOP_GAMES[Period.HOUR]]
    dashboard = Dashboard(warehouse)
    with pytest.raises(FileNotFoundError, match="no complete version"):
        dashboard.top_games()
    refresh(warehouse, str(landing), golden.AS_OF, views=views)
    old_version_df = dashboard.top_games()
    old_rows = collect_rows(dashboard.top_games())

    write_parquet_file(landing / "late.parquet", [golden.LATE_ROW])
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(warehouse, "_write_folder", fail_after_partial_write)
        refresh(warehouse, str(landing), golden.AS_OF, views=views)
    assert collect_rows(dashboard.top_games()) == old_rows

    refresh(warehouse, str(landing), golden.AS_OF, views=views)
    assert collect_rows(dashboard.top_games().select("hours_watched")) == [
        (9,),
        (9,),
        (1,),
    ]
    assert (
        collect_rows(old_version_df) == old_rows != collect_rows(dashboard.top_games())
    )


def test_backfill_clears_partition_when_all_rows_are_invalid(spark, warehouse):
    first_ts = parse_utc("2020-01-01 12:00")
    second_ts = parse_utc("2020-01-02 12:00")
    rows = [
        make_snapshot(timestamp=first_ts),
        make_snapshot(timestamp=second_ts, viewer_count=1),
    ] * 20
    backfill(warehouse, make_df(spark, rows).repartition(8))
    assert len(get_parquet_mtimes(warehouse.path(tables.SILVER))) == 2

    gold_df = backfill(
        warehouse,
        make_df(spark, [make_snapshot(timestamp=second_ts, started_at="never")]),
    )
    assert collect_rows(gold_df.select("timestamp", "total_viewer_count")) == [
        (first_ts, 200)
    ]
    assert warehouse.read(tables.SILVER).count() == 20
    assert collect_rows(warehouse.read_last_date(tables.GOLD)) == collect_rows(gold_df)
    assert backfill(warehouse, make_df(spark, rows)).count() == 2


def test_backfill_overwrites_only_partitions_in_its_input(spark, warehouse):
    first_ts = parse_utc("2020-01-01 12:00")
    second_ts = parse_utc("2020-01-02 12:00")
    backfill(
        warehouse,
        make_df(
            spark,
            [make_snapshot(timestamp=first_ts), make_snapshot(timestamp=second_ts)],
        ),
    )
    gold_df = backfill(
        warehouse, make_df(spark, [make_snapshot(timestamp=second_ts, viewer_count=3)])
    )
    expected = [(first_ts, 10), (second_ts, 3)]
    assert (
        collect_sorted_rows(gold_df.select("timestamp", "total_viewer_count"))
        == expected
    )
    silver_df = warehouse.read(tables.SILVER)
    assert (
        collect_sorted_rows(silver_df.select("timestamp", "viewer_count")) == expected
    )


def test_backfill_rejects_a_refreshed_warehouse(spark, warehouse, landing):
    refresh(warehouse, str(landing), golden.AS_OF, views=[])
    with pytest.raises(ValueError, match="kept by refresh"):
        backfill(warehouse, make_df(spark, golden.ROWS))


def test_refresh_rejects_a_backfilled_warehouse(spark, warehouse, landing):
    backfill(warehouse, make_df(spark, golden.ROWS))
    with pytest.raises(ValueError, match="no record of a stream's progress"):
        refresh(warehouse, str(landing), golden.AS_OF)
    assert warehouse.read(tables.SILVER).count() == 9
