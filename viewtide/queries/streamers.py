"""Streamer queries: retention, name history and linked accounts."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from viewtide.operators import streamers
from viewtide.periods import as_utc
from viewtide.queries.inputs import read_clean
from viewtide.sources.warehouse import Warehouse
from viewtide.streaming.names import merge_names, read_name_history

SECOND_LOAD_START = datetime(2024, 3, 8, tzinfo=UTC)


def streamer_retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily streamer retention, with cohorts defined by first-seen date."""
    return streamers.retention_cohorts(read_clean(spark, data_dir))


def streamer_name_history(
    spark: SparkSession,
    data_dir: str,
    second_load_from: datetime = SECOND_LOAD_START,
    out_dir: str | None = None,
) -> DataFrame:
    """Build streamer name history with validity periods, in two loads split on `landed_at`."""
    warehouse = Warehouse(spark, out_dir)
    snapshots_df = read_clean(spark, data_dir)
    is_first_load = col("landed_at") < as_utc(second_load_from)
    merge_names(warehouse, snapshots_df.where(is_first_load), load_no=0)
    merge_names(warehouse, snapshots_df.where(~is_first_load), load_no=1)
    return read_name_history(warehouse)


def streamer_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group accounts that are linked through reused logins."""
    return streamers.identity_groups(read_clean(spark, data_dir))
