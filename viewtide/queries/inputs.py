"""Shared query inputs: default timestamps and readers for validated snapshots."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, timestamp_micros, unix_micros

from viewtide.operators.cleaning import clean
from viewtide.operators.filters import latest_snapshot, filter_trailing_period
from viewtide.periods import Period
from viewtide.sources.datasets import read_table, stream_table

# Use fixed defaults instead of the current time so queries over recorded data are reproducible.
AS_OF = datetime(2024, 3, 12, 23, 45, tzinfo=UTC)
TRAINING_CUTOFF = datetime(2024, 3, 10, tzinfo=UTC)

SNAPSHOTS = "stream_snapshots"


def read_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all snapshots that meet the silver expectations, keeping all columns."""
    return clean(read_table(spark, data_dir, SNAPSHOTS))


def read_recent(
    spark: SparkSession, data_dir: str, as_of: datetime, period: Period = Period.WEEK
) -> DataFrame:
    """Read valid snapshots for the trailing period, without validating older rows."""
    return clean(
        filter_trailing_period(read_table(spark, data_dir, SNAPSHOTS), period, as_of)
    )


def read_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read valid snapshots from the latest poll with at least one valid row.

    This is almost always the latest poll overall, which can be found without validating history.
    """
    landed_df = read_table(spark, data_dir, SNAPSHOTS)
    max_micros = landed_df.select(unix_micros(F.max("timestamp"))).first()[0]
    latest_df = clean(
        landed_df.where(col("timestamp") == timestamp_micros(lit(max_micros)))
    )
    return latest_snapshot(clean(landed_df)) if latest_df.isEmpty() else latest_df


def stream_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the same rows as `read_clean`, as a streaming DataFrame."""
    return clean(stream_table(spark, data_dir, SNAPSHOTS))
