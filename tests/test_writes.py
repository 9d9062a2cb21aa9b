"""Tests that partitioned writes use concurrent file writers instead of buffering and sorting rows."""

import pytest

from tests.events import assert_writes_without_sorting
from tests.support import get_parquet_mtimes, collect_sorted_rows
from viewtide.queries.catalog import QUERIES
from viewtide.sources import storage
from viewtide.sources.warehouse import Table, Warehouse

CONCURRENT_WRITERS_KEY = "spark.sql.maxConcurrentOutputFileWriters"
WRITING_QUERIES = [
    "bronze_ingest",
    "gold_game_metrics",
    "refresh_all_datasets",
    "refresh_without_new_data",
    "silver_clean",
]


@pytest.mark.parametrize("name", WRITING_QUERIES)
def test_layers_are_written_without_sorting(spark, awkward_dir, tmp_path, name):
    assert_writes_without_sorting(
        spark, tmp_path, lambda: QUERIES[name](spark, awkward_dir)
    )


@pytest.mark.parametrize("own", [None, "0", "5"])
def test_concurrent_writers_default_applies_only_when_unset(spark, own):
    session = spark.newSession()
    if own:
        session.conf.set(CONCURRENT_WRITERS_KEY, own)
    table = Table("parts", {"id": "bigint"}, {"part": "bigint"})
    Warehouse(session).replace_partitions(
        table, session.range(4).selectExpr("id", "id AS part")
    )
    assert session.conf.get(CONCURRENT_WRITERS_KEY) == (
        own or str(storage.MAX_OPEN_FILES)
    )


def test_writes_one_file_per_partition_when_partitions_exceed_writer_limit(
    spark, warehouse
):
    table = Table("parts", {"id": "bigint"}, {"part": "bigint"})
    num_partitions = storage.MAX_OPEN_FILES + 8
    df = spark.range(1000).selectExpr("id", f"id % {num_partitions} AS part")
    warehouse.replace_partitions(table, df)
    assert collect_sorted_rows(warehouse.read(table)) == collect_sorted_rows(df)
    assert len(get_parquet_mtimes(warehouse.path(table))) == num_partitions
