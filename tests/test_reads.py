"""Test that jobs scan only the rows they need and still handle edge cases correctly."""

from datetime import timedelta

import pytest

from tests.events import count_rows_read
from tests.support import (
    assert_same_table,
    delete_last_commits,
    make_df,
    make_snapshot,
    collect_sorted_rows,
    write_parquet_file,
)
from viewtide import Period, refresh
from viewtide.plans.views import store_views
from viewtide.queries.inputs import AS_OF
from viewtide.schemas import PROVENANCE, SNAPSHOT
from viewtide.sources import tables
from viewtide.streaming.compaction import HISTORY, compact_landing

SNAPSHOT_WITH_PROVENANCE = {**SNAPSHOT, **PROVENANCE}


@pytest.fixture
def landing(tmp_path):
    return tmp_path / "landing"


@pytest.mark.parametrize(("page_no", "searched"), [(2, 1000), (None, 0)])
def test_compaction_scans_batch_once_each_to_count_write_and_verify(
    spark, warehouse, landing, tmp_path, page_no, searched
):
    write_parquet_file(
        landing / "first.parquet",
        [make_snapshot(page_no=1)] * 1000,
        SNAPSHOT_WITH_PROVENANCE,
    )
    compact_landing(warehouse, str(landing))
    write_parquet_file(
        landing / "late.parquet",
        [make_snapshot(page_no=page_no)] * 20,
        SNAPSHOT_WITH_PROVENANCE,
    )
    rows_read = count_rows_read(
        spark, tmp_path, lambda: compact_landing(warehouse, str(landing))
    )
    assert rows_read == 3 * 20 + searched
    assert warehouse.read(HISTORY).count() == 1020


def test_compaction_deduplicates_pages_and_keeps_null_key_rows(
    spark, warehouse, landing
):
    null_key_rows = [
        make_snapshot(),
        make_snapshot(timestamp=None),
        make_snapshot(timestamp=None, page_no=1),
    ]
    first_page = [make_snapshot(page_no=1)] * 5
    second_page = [make_snapshot(page_no=2)] * 2
    for batch_no, rows in enumerate(
        [first_page + null_key_rows, [], first_page * 4 + second_page + null_key_rows]
    ):
        write_parquet_file(
            landing / f"{batch_no}.parquet", rows, SNAPSHOT_WITH_PROVENANCE
        )
        compact_landing(warehouse, str(landing))
    delete_last_commits(warehouse.root)
    compact_landing(warehouse, str(landing))
    history_df = warehouse.read(HISTORY)
    assert_same_table(
        history_df.select(*SNAPSHOT_WITH_PROVENANCE),
        make_df(
            spark,
            first_page + second_page + null_key_rows * 2,
            SNAPSHOT_WITH_PROVENANCE,
        ),
    )
    assert collect_sorted_rows(history_df.groupBy("tier").count()) == [(1, 13)]


def test_refresh_skips_files_without_page_keys_and_deduplicates_pages(
    spark, warehouse, landing, tmp_path
):
    null_key_rows = [make_snapshot(game_id=None)] * 50 + [
        make_snapshot(timestamp=None, page_no=1)
    ]
    write_parquet_file(
        landing / "unnamed.parquet", null_key_rows, SNAPSHOT_WITH_PROVENANCE
    )
    write_parquet_file(
        landing / "paged.parquet",
        [make_snapshot(page_no=1)] * 2,
        SNAPSHOT_WITH_PROVENANCE,
    )
    refresh(warehouse, str(landing), AS_OF, views=[], files_per_batch=1)
    rows_read = count_rows_read(
        spark, tmp_path, lambda: refresh(warehouse, str(landing), AS_OF, views=[])
    )
    assert rows_read == 2

    overlapping_batch = [
        *null_key_rows,
        make_snapshot(page_no=1),
        make_snapshot(page_no=2),
    ]
    write_parquet_file(
        landing / "again.parquet", overlapping_batch, SNAPSHOT_WITH_PROVENANCE
    )
    refresh(warehouse, str(landing), AS_OF, views=[])
    gold_df = warehouse.read(tables.GOLD).select("game_id", "total_streamers")
    assert collect_sorted_rows(gold_df) == [("g1", 3), (None, 100)]


def test_period_views_share_scans_and_are_ranked_independently(
    spark, warehouse, landing, tmp_path
):
    day_start = Period.DAY.start(AS_OF)
    week_start = Period.WEEK.start(AS_OF)
    null_fields = dict.fromkeys(
        ["game_id", "game_name", "user_id", "user_name", "viewer_count"]
    )
    rows = [
        *[make_snapshot(timestamp=day_start)] * 2,
        make_snapshot(timestamp=day_start, **null_fields),
        make_snapshot(
            timestamp=week_start, game_id="g2", user_id="u2", viewer_count=20
        ),
        make_snapshot(timestamp=week_start - timedelta(microseconds=1)),
    ]
    write_parquet_file(landing / "rows.parquet", rows)
    silver_df = spark.read.parquet(str(landing))
    views = [*tables.TOP_GAMES.values(), *tables.PERIOD_METRICS.values()]
    rows_read = count_rows_read(
        spark, tmp_path, lambda: store_views(warehouse, views, silver_df, AS_OF)
    )
    store_views(warehouse, tables.TOP_STREAMERS.values(), silver_df, AS_OF)

    def read_views(views_by_period):
        return [
            collect_sorted_rows(warehouse.read(view))
            for view in views_by_period.values()
        ]

    totals = read_views(tables.PERIOD_METRICS)
    assert totals == [[(None, 0, 0, None)], [(20, 3, 1, 5)], [(40, 4, 2, 10)]]
    assert read_views(tables.TOP_GAMES) == [
        [],
        [("g1", "Chess", 5, 20, 2, 1, 1), (None, None, None, None, 0, 2, 2)],
        [
            ("g1", "Chess", 5, 20, 2, 1, 1),
            ("g2", "Chess", 5, 20, 1, 1, 1),
            (None, None, None, None, 0, 2, 2),
        ],
    ]
    assert read_views(tables.TOP_STREAMERS) == [
        [],
        [("u1", "Ann", 10, 5, 1, 1), (None, None, None, None, 2, 2)],
        [
            ("u1", "Ann", 10, 5, 1, 2),
            ("u2", "Ann", 20, 5, 1, 1),
            (None, None, None, None, 2, 3),
        ],
    ]
    assert rows_read == 2 * len(rows)
