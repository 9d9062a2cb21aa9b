"""Tests for validating and quarantining landed rows."""

from tests.support import assert_same_table, make_df, make_snapshot, collect_sorted_rows
from viewtide.plans.quarantine import (
    ACCEPTED,
    QUARANTINE,
    RULE_FAILURES,
    validate_snapshots,
)


def test_accepts_valid_rows_and_quarantines_invalid_rows_unchanged(spark, warehouse):
    valid_rows = [make_snapshot(), make_snapshot(viewer_count=0, game_id=None)]
    multi_violation_row = make_snapshot(
        user_id="", viewer_count=None, title="kept", tags=["kept"]
    )
    invalid_rows = [
        multi_violation_row,
        multi_violation_row,
        make_snapshot(viewer_count=-1),
        make_snapshot(started_at="2024-02-30"),
    ]

    validate_snapshots(warehouse, make_df(spark, valid_rows + invalid_rows))

    assert_same_table(warehouse.read(ACCEPTED), make_df(spark, valid_rows))
    assert_same_table(
        warehouse.read(QUARANTINE).drop("reasons"), make_df(spark, invalid_rows)
    )
    assert dict(collect_sorted_rows(warehouse.read(RULE_FAILURES))) == {
        "no_timestamp": 0,
        "no_stream_id": 0,
        "no_user_id": 2,
        "bad_started_at": 1,
        "bad_viewer_count": 3,
    }
