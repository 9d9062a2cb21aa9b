"""Tests that sinks apply each batch exactly once, regardless of where an earlier attempt failed."""

from datetime import date

import pytest

from tests.support import (
    assert_same_table,
    get_parquet_mtimes,
    make_df,
    collect_sorted_rows,
    write_parquet_file,
)
from viewtide.sources.files import stream_files
from viewtide.sources.warehouse import Table
from viewtide.streaming import sinks

COUNTS_TABLE = Table("counts", {"key": "string", "total": "bigint"}, {"day": "date"})
SEEN_TABLE = Table(
    "seen", {"key": "string", "total": "bigint"}, {"day": "date", "batch_id": "bigint"}
)
MONDAY = date(2024, 3, 4)
TUESDAY = date(2024, 3, 5)

FIRST_BATCH = [
    ("a", 1, MONDAY),
    (None, 1, MONDAY),
    ("a", 1, None),
    ("kept", 1, None),
    ("a", 1, TUESDAY),
]
SECOND_BATCH = [(None, 5, MONDAY), ("a", 5, None)]
MERGED_ROWS = [
    ("a", 1, MONDAY),
    ("a", 1, TUESDAY),
    ("a", 6, None),
    ("kept", 1, None),
    (None, 6, MONDAY),
]


def make_batch_df(spark, rows):
    columns = COUNTS_TABLE.all_columns
    return make_df(
        spark, [dict(zip(columns, row, strict=True)) for row in rows], columns
    )


def merge_counts(warehouse, batch_id, rows):
    updates_df = make_batch_df(warehouse.spark, rows)
    sinks.merge_batch(
        warehouse, COUNTS_TABLE, updates_df, batch_id, sinks.make_sum_combiner("total")
    )


def test_merge_batch_is_idempotent(warehouse):
    for batch_id, rows in [
        (0, []),
        (1, FIRST_BATCH),
        (1, FIRST_BATCH),
        (2, SECOND_BATCH),
        (2, SECOND_BATCH),
        (3, []),
    ]:
        merge_counts(warehouse, batch_id, rows)
    assert collect_sorted_rows(warehouse.read(COUNTS_TABLE)) == MERGED_ROWS


def test_retry_restores_partition_lost_during_write(warehouse):
    merge_counts(warehouse, 0, FIRST_BATCH)
    merge_counts(warehouse, 1, SECOND_BATCH)
    for file in get_parquet_mtimes(f"{warehouse.path(COUNTS_TABLE)}/day={MONDAY}"):
        file.unlink()
    merge_counts(warehouse, 1, SECOND_BATCH)
    assert collect_sorted_rows(warehouse.read(COUNTS_TABLE)) == MERGED_ROWS


def test_retry_recovers_from_failed_staging_marker_write(warehouse, monkeypatch):
    def fail(*_):
        raise OSError("storage is unavailable")

    merge_counts(warehouse, 0, FIRST_BATCH)
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(sinks.storage, "make_marker", fail)
        merge_counts(warehouse, 1, SECOND_BATCH)
    merge_counts(warehouse, 1, SECOND_BATCH)
    assert collect_sorted_rows(warehouse.read(COUNTS_TABLE)) == MERGED_ROWS


def test_out_of_order_batch_is_rejected(warehouse):
    merge_counts(warehouse, 0, FIRST_BATCH)
    merge_counts(warehouse, 1, SECOND_BATCH)
    with pytest.raises(ValueError, match="out of order"):
        merge_counts(warehouse, 0, FIRST_BATCH)
    assert collect_sorted_rows(warehouse.read(COUNTS_TABLE)) == MERGED_ROWS


def test_existing_table_without_checkpoint_is_rejected(spark, warehouse, tmp_path):
    warehouse.replace(COUNTS_TABLE, make_batch_df(spark, FIRST_BATCH))
    write_parquet_file(
        tmp_path / "in/rows.parquet",
        [{"key": "a", "total": 1}],
        COUNTS_TABLE.all_columns,
    )
    stream_df = stream_files(spark, str(tmp_path / "in"), COUNTS_TABLE.all_columns)
    with pytest.raises(ValueError, match="no record of a stream's progress"):
        sinks.merge_stream(
            stream_df,
            warehouse,
            COUNTS_TABLE,
            sinks.make_sum_combiner("total"),
            sinks.make_sum_combiner("total"),
        )
    assert_same_table(warehouse.read(COUNTS_TABLE), make_batch_df(spark, FIRST_BATCH))


def test_appends_only_new_keys_without_rewriting_existing_files(spark, warehouse):
    sinks.append_new_records(
        warehouse, SEEN_TABLE, make_batch_df(spark, FIRST_BATCH), 0, ["day", "key"]
    )
    mtimes_before = get_parquet_mtimes(warehouse.path(SEEN_TABLE))
    for _ in range(2):
        batch_df = make_batch_df(spark, [*SECOND_BATCH, ("new", 5, MONDAY)])
        sinks.append_new_records(warehouse, SEEN_TABLE, batch_df, 1, ["day", "key"])
    stored_rows = collect_sorted_rows(warehouse.read(SEEN_TABLE))
    assert [row for row in stored_rows if row[-1] == 1] == [("new", 5, MONDAY, 1)]
    assert (
        mtimes_before.items() < get_parquet_mtimes(warehouse.path(SEEN_TABLE)).items()
    )
