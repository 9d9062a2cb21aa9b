"""Tests for batch and streaming ingestion of stored API pages into the landing zone."""

import json
from datetime import UTC, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.support import (
    get_parquet_mtimes,
    delete_last_commits,
    make_df,
    collect_rows,
    collect_sorted_rows,
    parse_utc,
    write_parquet_file,
)
from viewtide import land_polls, refresh
from viewtide.operators.audits import audit_refresh_row_counts
from viewtide.operators.pages import find_undeclared_values
from viewtide.plans.refresh import reconcile
from viewtide.schemas import API_PAGE, REFRESH_RUN, SNAPSHOT
from viewtide.sources.files import read_files, stream_files
from viewtide.sources.landing import LandingFolder
from viewtide.streaming.assembly import POLL_STATES, assemble_polls
from viewtide.streaming.compaction import HISTORY, compact_landing

POLL_TS = parse_utc("2024-03-05 13:00:09.25")
NEXT_POLL_TS = parse_utc("2024-03-05 13:15:00")


def make_api_page(page_no, *ids, cursor=None, poll=POLL_TS, **fields):
    body = {
        "data": [{"id": id_, **fields} for id_ in ids],
        "pagination": {"cursor": cursor},
    }
    return {"poll_ts": poll, "page_no": page_no, "body": json.dumps(body)}


@pytest.fixture
def landing(tmp_path) -> Path:
    return tmp_path / "landing"


def land_pages(spark, landing_dir, pages):
    return [
        row[1:]
        for row in collect_sorted_rows(
            land_polls(make_df(spark, pages, API_PAGE), str(landing_dir))
        )
    ]


def read_landed_ids(spark, landing_dir):
    return [
        stream_id
        for stream_id, *_ in collect_sorted_rows(
            read_files(spark, str(landing_dir), SNAPSHOT)
        )
    ]


def test_writes_poll_to_date_partition_as_gzip_with_all_fields(spark, landing):
    land_pages(
        spark,
        landing,
        [make_api_page(1, "a", tags=["x", None], viewer_count="?", rating={"n": 1})],
    )
    (file,) = get_parquet_mtimes(landing)
    partition_path = "year=2024/month=3/day=5/poll=2024-03-05_07-00-09_1709643609250000"
    assert file.parent == landing / partition_path
    assert pq.read_metadata(file).row_group(0).column(0).compression == "GZIP"
    (row,) = pq.ParquetFile(file).read().to_pylist()
    assert (row["stream_id"], row["tags"], row["viewer_count"]) == (
        "a",
        ["x", None],
        None,
    )
    assert json.loads(dict(row["other_fields"])["rating"]) == {"n": 1}


def test_history_preserves_mistyped_and_unknown_fields_as_strings(
    spark, warehouse, landing
):
    mistyped_fields = {
        "viewer_count": "12",
        "is_mature": 1,
        "tags": ["x", 2],
        "tag_ids": "none",
    }
    unknown_fields = {
        "type": "live",
        "rating": {"z": [1.5, None], "a": "é"},
        "blank": None,
        "title": None,
    }
    valid_fields = {
        "viewer_count": 3,
        "tags": [],
        "tag_ids": ["t", None],
        "is_mature": False,
    }
    pages = [
        make_api_page(1, 7, cursor="c", **mistyped_fields),
        make_api_page(2, "b", **unknown_fields, **valid_fields),
    ]
    start = datetime.now(UTC)
    land_pages(spark, landing, pages)
    compact_landing(warehouse, str(landing))

    history_df = warehouse.read(HISTORY)
    assert [
        row[1:] for row in collect_sorted_rows(find_undeclared_values(history_df))
    ] == [
        ("b", "rating", '{"z":[1.5,null],"a":"é"}'),
        ("b", "tag_ids", '["t",null]'),
        ("b", "type", "live"),
        (None, "id", "7"),
        (None, "is_mature", "1"),
        (None, "tag_ids", "none"),
        (None, "tags", '["x",2]'),
        (None, "viewer_count", "12"),
    ]
    run_times = enumerate([POLL_TS, start, datetime.now(UTC)])
    runs = [
        {"run_id": run_id, "run_at": run_at, "succeeded": True}
        for run_id, run_at in run_times
    ]
    audit_df = audit_refresh_row_counts(history_df, make_df(spark, runs, REFRESH_RUN))
    assert collect_sorted_rows(audit_df.select("run_id", "new_rows")) == [
        (0, 0),
        (1, 0),
        (2, 2),
    ]


@pytest.mark.parametrize("is_damaged_first", [False, True])
def test_repaired_poll_is_not_double_counted(
    spark, warehouse, landing, monkeypatch, is_damaged_first
):
    monkeypatch.setattr("viewtide.sources.landing.PAGES_PER_FILE", 2)
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    stream_fields = {"viewer_count": 5, "started_at": "2024-03-05"}
    pages = [
        make_api_page(page_no, "a", "a", cursor="c", **stream_fields)
        for page_no in range(1, 11)
    ] + [make_api_page(11)]

    def ingest_and_reconcile():
        refresh(warehouse, str(landing), POLL_TS, views=[])
        compact_landing(warehouse, str(landing))
        return collect_rows(reconcile(warehouse).select("gold_viewers", "consistent"))[
            0
        ]

    land_pages(session, landing, pages)
    file_to_delete = next(iter(get_parquet_mtimes(landing)))
    if is_damaged_first:
        file_to_delete.unlink()
    assert ingest_and_reconcile()[1] != is_damaged_first
    file_to_delete.unlink(missing_ok=True)
    assert land_pages(session, landing, pages) == [("landed", 200, 20)]
    assert ingest_and_reconcile() == (100, True)
    assert warehouse.read(HISTORY).count() == 20


def test_failed_refresh_recovers_after_corrupt_file_is_rewritten(
    spark, warehouse, landing
):
    land_pages(spark, landing, [make_api_page(1, "a")])
    # Simulate a corrupt Parquet file.
    next(iter(get_parquet_mtimes(landing))).write_bytes(b"PAR1")
    with pytest.raises(StreamingQueryException):
        refresh(warehouse, str(landing), POLL_TS, views=[])
    land_pages(spark, landing, [make_api_page(1, "a")])
    refresh(warehouse, str(landing), POLL_TS, views=[])
    assert collect_rows(reconcile(warehouse).select("bronze_rows", "consistent")) == [
        (1, True)
    ]


def test_reconciliation_detects_duplicate_poll(spark, warehouse, landing):
    land_pages(spark, landing, [make_api_page(1, "a")])
    (file,) = get_parquet_mtimes(landing)
    file.with_name("copy.parquet").write_bytes(file.read_bytes())
    refresh(warehouse, str(landing), POLL_TS, views=[])
    assert collect_rows(
        reconcile(warehouse).select("miscounted_polls", "consistent")
    ) == [(1, False)]


def test_rerun_writes_only_missing_polls(spark, landing):
    pages = [
        make_api_page(1, "a", "a"),
        make_api_page(2, "stray"),
        make_api_page(1, "b", cursor="c", poll=NEXT_POLL_TS),
    ]
    assert land_pages(spark, landing, pages) == [("landed", 200, 2), ("failed", 500, 0)]
    initial_mtimes = get_parquet_mtimes(landing)

    pages += [make_api_page(2, "c", poll=NEXT_POLL_TS)] * 2
    assert land_pages(spark, landing, pages) == [
        ("skipped", 200, 2),
        ("landed", 200, 2),
    ]
    assert initial_mtimes.items() < get_parquet_mtimes(landing).items()
    assert read_landed_ids(spark, landing) == ["a", "a", "b", "c"]


@pytest.mark.parametrize(
    "damage", [Path.unlink, lambda file: file.write_bytes(b"PAR1")]
)
def test_partially_written_poll_is_rewritten(spark, landing, damage):
    pages = [make_api_page(1, "a", cursor="c"), make_api_page(2, "b")]
    land_pages(spark, landing, pages)
    # Simulate a writer crash by deleting or truncating a file.
    damage(next(iter(get_parquet_mtimes(landing))))
    assert land_pages(spark, landing, pages) == [("landed", 200, 2)]
    assert read_landed_ids(spark, landing) == ["a", "b"]


def test_polls_with_same_local_time_use_separate_partitions(spark, landing):
    dst_overlap_timestamps = parse_utc("2024-11-03 06:30"), parse_utc(
        "2024-11-03 07:30"
    )
    for poll_ts in dst_overlap_timestamps:
        assert land_pages(spark, landing, [make_api_page(1, "a", poll=poll_ts)]) == [
            ("landed", 200, 1)
        ]
    assert read_landed_ids(spark, landing) == ["a", "a"]


def test_large_poll_spans_multiple_files_and_is_rewritten_if_one_is_missing(
    spark, landing, monkeypatch
):
    monkeypatch.setattr("viewtide.sources.landing.PAGES_PER_FILE", 2)
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    pages = [
        make_api_page(page_no, f"s{page_no}", cursor="c") for page_no in range(1, 20)
    ] + [make_api_page(20)]
    assert land_pages(session, landing, pages) == [("landed", 200, 19)]
    assert len(get_parquet_mtimes(landing)) > 1

    next(iter(get_parquet_mtimes(landing))).unlink()
    assert land_pages(session, landing, pages) == [("landed", 200, 19)]


def test_stream_buffers_poll_until_all_pages_arrive(
    spark, warehouse, landing, tmp_path
):
    def ingest_batch(name, pages):
        write_parquet_file(tmp_path / "pages" / f"{name}.parquet", pages, API_PAGE)
        stream_df = stream_files(spark, str(tmp_path / "pages"), API_PAGE)
        assemble_polls(warehouse, stream_df, LandingFolder(str(landing)))
        return [row[1:4] for row in collect_sorted_rows(warehouse.read(POLL_STATES))]

    # This body is corrupted on purpose.
    malformed_page = {"poll_ts": NEXT_POLL_TS, "page_no": 2, "body": '{"data": [{"id"'}
    assert (
        ingest_batch("tails", [make_api_page(2, "b"), malformed_page])
        == [("pending", None, None)] * 2
    )
    assert not get_parquet_mtimes(landing)

    first_pages = [
        make_api_page(1, "a", cursor="c"),
        make_api_page(1, "x", cursor="c", poll=NEXT_POLL_TS),
    ]
    final_states = [("complete", 2, 2), ("failed", None, None)]
    assert ingest_batch("heads", first_pages) == final_states
    mtimes_before_replay = get_parquet_mtimes(landing)

    delete_last_commits(warehouse.root)
    assert (
        ingest_batch("repeats", [*first_pages, make_api_page(3, "stray")])
        == final_states
    )
    assert get_parquet_mtimes(landing) == mtimes_before_replay
    assert read_landed_ids(spark, landing) == ["a", "b"]
