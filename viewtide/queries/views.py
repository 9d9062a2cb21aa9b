"""Queries that materialize the eleven views from a dataset's snapshots and read them back."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from viewtide.periods import Period
from viewtide.plans.views import store_views
from viewtide.queries.inputs import AS_OF, read_clean, read_latest, read_recent
from viewtide.sources import tables
from viewtide.sources.warehouse import Table, Warehouse


def top_games_hour(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    out_dir: str | None = None,
) -> DataFrame:
    """Rank every game by hours watched and by peak audience over the last hour."""
    return _refresh_period_view(
        tables.TOP_GAMES, Period.HOUR, spark, data_dir, as_of, out_dir
    )


def top_games_day(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    out_dir: str | None = None,
) -> DataFrame:
    """Rank every game by hours watched and by peak audience over the last day."""
    return _refresh_period_view(
        tables.TOP_GAMES, Period.DAY, spark, data_dir, as_of, out_dir
    )


def top_games_week(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    out_dir: str | None = None,
) -> DataFrame:
    """Rank every game by hours watched and by peak audience over the last week."""
    return _refresh_period_view(
        tables.TOP_GAMES, Period.WEEK, spark, data_dir, as_of, out_dir
    )


def top_streamers_hour(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    out_dir: str | None = None,
) -> DataFrame:
    """Rank every streamer by hours watched and by peak viewers over the last hour."""
    return _refresh_period_view(
        tables.TOP_STREAMERS, Period.HOUR, spark, data_dir, as_of, out_dir
    )


def top_streamers_day(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    out_dir: str | None = None,
) -> DataFrame:
    """Rank every streamer by hours watched and by peak viewers over the last day."""
    return _refresh_period_view(
        tables.TOP_STREAMERS, Period.DAY, spark, data_dir, as_of, out_dir
    )


def top_streamers_week(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    out_dir: str | None = None,
) -> DataFrame:
    """Rank every streamer by hours watched and by peak viewers over the last week."""
    return _refresh_period_view(
        tables.TOP_STREAMERS, Period.WEEK, spark, data_dir, as_of, out_dir
    )


def period_metrics_hour(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    out_dir: str | None = None,
) -> DataFrame:
    """Aggregate platform-wide viewers, streams, games and hours watched over the last hour."""
    return _refresh_period_view(
        tables.PERIOD_METRICS, Period.HOUR, spark, data_dir, as_of, out_dir
    )


def period_metrics_day(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    out_dir: str | None = None,
) -> DataFrame:
    """Aggregate platform-wide viewers, streams, games and hours watched over the last day."""
    return _refresh_period_view(
        tables.PERIOD_METRICS, Period.DAY, spark, data_dir, as_of, out_dir
    )


def period_metrics_week(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    out_dir: str | None = None,
) -> DataFrame:
    """Aggregate platform-wide viewers, streams, games and hours watched over the last week."""
    return _refresh_period_view(
        tables.PERIOD_METRICS, Period.WEEK, spark, data_dir, as_of, out_dir
    )


def latest_metrics(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return viewer, live stream and game totals for the latest poll."""
    return _refresh_and_read_view(
        tables.LATEST_METRICS, read_latest(spark, data_dir), AS_OF, out_dir
    )


def unique_streamers(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return the distinct streamer names across the full history."""
    return _refresh_and_read_view(
        tables.UNIQUE_STREAMERS, read_clean(spark, data_dir), AS_OF, out_dir
    )


def _refresh_period_view(
    family: dict[Period, Table],
    period: Period,
    spark: SparkSession,
    data_dir: str,
    as_of: datetime,
    out_dir: str | None,
) -> DataFrame:
    return _refresh_and_read_view(
        family[period], read_recent(spark, data_dir, as_of, period), as_of, out_dir
    )


def _refresh_and_read_view(
    view: Table, silver: DataFrame, as_of: datetime, out_dir: str | None
) -> DataFrame:
    warehouse = Warehouse(silver.sparkSession, out_dir)
    store_views(warehouse, [view], silver, as_of)
    return warehouse.read(view)
