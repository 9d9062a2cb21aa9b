"""Tests that incremental job output is unaffected by arrival order, batching, restarts or replays."""

from datetime import timedelta
from random import Random

import pytest

from tests.awkward import generate_edge_case_tables
from tests.support import (
    assert_same_table,
    get_parquet_mtimes,
    delete_last_commits,
    make_df,
    collect_rows,
    count_rows_written,
    run_selected_concurrently,
    run_sql,
    make_snapshot,
    collect_sorted_rows,
    parse_utc,
    write_dataset,
    write_parquet_file,
)
from viewtide.queries.catalog import QUERIES
from viewtide.queries.inputs import stream_clean
from viewtide.queries.sql import plain_sql, with_common_tables
from viewtide.schemas import SNAPSHOT
from viewtide.streaming.compaction import HISTORY, compact_landing
from viewtide.streaming.names import merge_names, read_name_history, update_name_history
from viewtide.streaming.profiles import PROFILE_CHANGES, read_profiles, update_profiles
from viewtide.streaming.sessions import (
    SESSION_CHANGES,
    merge_sessions,
    read_sessions,
    update_sessions,
)

EXACT_JOBS = [
    "gold_game_metrics",
    "stream_daily_top_streamers",
    "stream_genre_audience",
    "stream_platform_totals",
    "stream_poll_assembly",
    "stream_sliding_game_hours",
    "stream_streamer_profiles",
    "stream_streamer_sessions",
]


@pytest.fixture(scope="module")
def after_three_deliveries(request, spark, tmp_path_factory):
    """Run each job on three loads of shuffled edge-case rows, replaying its last batch on restart."""
    root = tmp_path_factory.mktemp("deliveries")

    def run_job(job):
        tables = generate_edge_case_tables()
        streaming_tables = {
            name: tables.pop(name) for name in ("stream_snapshots", "api_pages")
        }
        for rows in streaming_tables.values():
            Random(job).shuffle(rows)
        for part in range(3):
            batch = {name: rows[part::3] for name, rows in streaming_tables.items()}
            data_dir = write_dataset(
                root / job / "in", batch if part else batch | tables, part
            )
            delete_last_commits(root / job / "out")
            result_df = QUERIES[job](spark, data_dir, out_dir=str(root / job / "out"))
        return result_df.toArrow()

    return run_selected_concurrently(request, "job", run_job)


@pytest.mark.parametrize("job", EXACT_JOBS)
def test_incremental_result_matches_full_recompute(
    job, after_three_deliveries, awkward_dir
):
    assert_same_table(
        after_three_deliveries[job].result(), run_sql(awkward_dir, plain_sql(job))
    )


@pytest.mark.parametrize("job", ["stream_dedupe_observations"])
def test_deduplication_emits_each_observation_once_unchanged(
    job, after_three_deliveries, awkward_dir
):
    statement = """
        SELECT stream_id, timestamp, user_id, game_id, viewer_count
        FROM clean WHERE stream_id IS NOT NULL"""
    candidates = set(collect_rows(run_sql(awkward_dir, with_common_tables(statement))))
    output_rows = collect_rows(after_three_deliveries[job].result())
    assert set(output_rows) <= candidates
    assert sorted(row[:2] for row in output_rows) == sorted(
        {row[:2] for row in candidates}
    )


def test_late_row_merges_two_sessions_across_midnight(spark, warehouse):
    def merge_and_collect(batch_id, *observations):
        rows = [
            make_snapshot(stream_id=stream_id, timestamp=parse_utc(ts))
            for stream_id, ts in observations
        ]
        merge_sessions(warehouse, make_df(spark, rows), batch_id)
        return [row[1:5] for row in collect_sorted_rows(read_sessions(warehouse))]

    initial_observations = [
        ("old", "2024-03-01"),
        ("a", "2024-03-05 23:20"),
        ("b", "2024-03-06 00:40"),
    ]
    assert len(merge_and_collect(0, *initial_observations)) == 3
    mtimes_before = get_parquet_mtimes(warehouse.path(SESSION_CHANGES))

    after_gap_ts = "2024-03-06 01:20:00.000001"
    assert merge_and_collect(1, ("a", "2024-03-06 00:00"), ("b", after_gap_ts)) == [
        (parse_utc("2024-03-01"), parse_utc("2024-03-01"), 1, 1),
        (parse_utc("2024-03-05 23:20"), parse_utc("2024-03-06 00:40"), 3, 2),
        (parse_utc(after_gap_ts), parse_utc(after_gap_ts), 1, 1),
    ]
    assert mtimes_before
    assert (
        mtimes_before.items()
        <= get_parquet_mtimes(warehouse.path(SESSION_CHANGES)).items()
    )


def test_late_name_change_splits_validity_interval_and_loads_are_idempotent(
    spark, warehouse
):
    days = [parse_utc("2024-03-01") + timedelta(days=offset) for offset in range(5)]
    initial_df = make_df(
        spark, [make_snapshot(timestamp=days[offset]) for offset in (0, 1, 3, 4)]
    )
    late_df = make_df(spark, [make_snapshot(timestamp=days[2], user_name="ann")])
    empty_df = make_df(spark, [])
    for load_id, df in [
        (0, initial_df),
        (1, late_df),
        (1, late_df),
        (0, initial_df),
        (2, late_df),
        (3, empty_df),
    ]:
        merge_names(warehouse, df, load_id)
    assert collect_sorted_rows(read_name_history(warehouse)) == [
        ("u1", 1, "Ann", days[0], days[2]),
        ("u1", 2, "ann", days[2], days[3]),
        ("u1", 3, "Ann", days[3], None),
    ]


def test_out_of_order_load_is_rejected(spark, warehouse):
    merge_names(warehouse, make_df(spark, [make_snapshot()]), 2)
    with pytest.raises(ValueError, match="out of order"):
        merge_names(warehouse, make_df(spark, [make_snapshot(user_id="u2")]), 1)


def test_streamed_name_history_matches_full_recompute(
    spark, warehouse, tmp_path, monkeypatch
):
    monkeypatch.setattr("viewtide.streaming.changes.FOLDERS_PER_FOLD", 2)
    rows = generate_edge_case_tables()["stream_snapshots"]
    for part in range(3):
        data_dir = write_dataset(
            tmp_path / "in", {"stream_snapshots": rows[part::3]}, part
        )
        update_name_history(warehouse, stream_clean(spark, data_dir))
    expected = run_sql(data_dir, plain_sql("streamer_name_history"))
    assert_same_table(read_name_history(warehouse), expected)


def test_compaction_preserves_all_rows_and_unaffected_files(spark, warehouse, tmp_path):
    landing = tmp_path / "landing"
    rows = generate_edge_case_tables()["stream_snapshots"]
    for file_index in range(10):
        write_parquet_file(
            landing / f"2024/3/{file_index}/rows.parquet", rows[file_index::10]
        )
    compact_landing(warehouse, str(landing), files_per_batch=5)
    history_mtimes = get_parquet_mtimes(warehouse.path(HISTORY))
    assert len(history_mtimes) == len({file.parent for file in history_mtimes})

    late_rows = [
        make_snapshot(timestamp=parse_utc("2024-03-05 12:00")),
        make_snapshot(timestamp=None),
    ]
    write_parquet_file(landing / "late.parquet", late_rows)
    landing_mtimes = get_parquet_mtimes(landing)
    assert (
        count_rows_written(
            warehouse.root, lambda: compact_landing(warehouse, str(landing))
        )
        == 2
    )
    delete_last_commits(warehouse.root)
    compact_landing(warehouse, str(landing))

    assert_same_table(
        warehouse.read(HISTORY).select(*SNAPSHOT), make_df(spark, rows + late_rows)
    )
    assert history_mtimes.items() < get_parquet_mtimes(warehouse.path(HISTORY)).items()
    assert get_parquet_mtimes(landing) == landing_mtimes


def test_compaction_merges_small_files_and_replay_restores_lost_output(
    warehouse, tmp_path
):
    def write_and_compact(file_index, row_count):
        write_parquet_file(
            tmp_path / f"landing/{file_index}.parquet", [make_snapshot()] * row_count
        )
        compact_landing(warehouse, str(tmp_path / "landing"))
        return len(get_parquet_mtimes(warehouse.path(HISTORY)))

    assert [write_and_compact(*step) for step in enumerate([150, 95, 2, 3, 6])] == [
        1,
        2,
        3,
        3,
        3,
    ]
    for file in get_parquet_mtimes(warehouse.path(HISTORY)):
        file.unlink()
    delete_last_commits(warehouse.root)
    compact_landing(warehouse, str(tmp_path / "landing"))
    assert warehouse.read(HISTORY).count() == 256


def test_compaction_fails_on_row_count_mismatch(warehouse, tmp_path, monkeypatch):
    replace_partitions = warehouse.replace_partitions
    write_parquet_file(tmp_path / "landing/rows.parquet", [make_snapshot()] * 3)

    def write_truncated(table, df):
        replace_partitions(table, df.limit(2))

    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="2 rows where 3"
    ):
        patch.setattr(warehouse, "replace_partitions", write_truncated)
        compact_landing(warehouse, str(tmp_path / "landing"))
    compact_landing(warehouse, str(tmp_path / "landing"))
    assert warehouse.read(HISTORY).count() == 3


@pytest.mark.parametrize(
    ("update", "most_rows"),
    [(update_profiles, 1), (update_name_history, 4), (update_sessions, 2)],
)
def test_late_row_has_bounded_write_amplification(
    spark, warehouse, tmp_path, update, most_rows
):
    def ingest_batch(part, rows):
        data_dir = write_dataset(tmp_path / "in", {"stream_snapshots": rows}, part)
        update(warehouse, stream_clean(spark, data_dir))

    days = [
        parse_utc("2024-01-01 12:00") + timedelta(days=offset) for offset in range(30)
    ]
    ingest_batch(
        0,
        [
            make_snapshot(user_id=str(user), timestamp=day)
            for user in range(20)
            for day in days
        ],
    )
    late_row = make_snapshot(
        user_id="3", user_name="Anna", timestamp=days[2] + timedelta(minutes=15)
    )
    assert (
        0
        < count_rows_written(warehouse.root, lambda: ingest_batch(1, [late_row]))
        <= most_rows
    )


def test_compacted_profiles_are_read_from_few_files(
    spark, warehouse, tmp_path, monkeypatch
):
    monkeypatch.setattr("viewtide.streaming.changes.FOLDERS_PER_FOLD", 2)
    for part in range(5):
        data_dir = write_dataset(
            tmp_path / "in", {"stream_snapshots": [make_snapshot()]}, part
        )
        update_profiles(warehouse, stream_clean(spark, data_dir))
    assert warehouse.published(PROFILE_CHANGES, "fold2") == [3]
    assert len(read_profiles(warehouse).inputFiles()) == 2
    assert collect_rows(
        read_profiles(warehouse).select("observations", "hours_watched")
    ) == [(5, 13)]
