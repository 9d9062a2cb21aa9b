"""Tables updated incrementally from the snapshot stream. Late rows are never dropped."""

from pyspark.sql import DataFrame, SparkSession

from viewtide.queries.inputs import stream_clean
from viewtide.sources.datasets import read_table
from viewtide.sources.warehouse import Warehouse
from viewtide.streaming import observations, profiles, rollups, sessions


def stream_platform_totals(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Update platform-wide viewer, stream and game counts per poll."""
    warehouse = Warehouse(spark, out_dir)
    rollups.update_poll_totals(warehouse, stream_clean(spark, data_dir))
    return warehouse.read(rollups.POLL_TOTALS).drop("poll_date")


def stream_sliding_game_hours(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Update per-game viewership over one-hour windows that slide every 15 minutes."""
    warehouse = Warehouse(spark, out_dir)
    rollups.update_sliding_game_hours(warehouse, stream_clean(spark, data_dir))
    return warehouse.read(rollups.SLIDING_GAME_HOURS).drop("viewer_sum", "poll_date")


def stream_genre_audience(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Update hourly viewership per primary genre, grouping new releases separately."""
    warehouse = Warehouse(spark, out_dir)
    catalog = read_table(spark, data_dir, "game_catalog")
    rollups.update_genre_audience(warehouse, stream_clean(spark, data_dir), catalog)
    return warehouse.read(rollups.GENRE_AUDIENCE).drop("viewer_sum", "poll_date")


def stream_daily_top_streamers(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Update the daily top 20 streamers for each language."""
    warehouse = Warehouse(spark, out_dir)
    rollups.update_daily_top_streamers(warehouse, stream_clean(spark, data_dir))
    leaderboard_table = rollups.DAILY_TOP_STREAMERS
    return warehouse.read(leaderboard_table).select(
        "poll_date", *leaderboard_table.columns
    )


def stream_dedupe_observations(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Deduplicate observations to one row per stream and poll."""
    warehouse = Warehouse(spark, out_dir)
    observations.append_observations(warehouse, stream_clean(spark, data_dir))
    return warehouse.read(observations.OBSERVATIONS).drop("poll_date", "batch_id")


def stream_streamer_sessions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Update streamer sessions, merging across reconnects and a single missed poll."""
    warehouse = Warehouse(spark, out_dir)
    sessions.update_sessions(warehouse, stream_clean(spark, data_dir))
    return sessions.read_sessions(warehouse)


def stream_streamer_profiles(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Update each streamer's profile with the latest name and lifetime totals."""
    warehouse = Warehouse(spark, out_dir)
    profiles.update_profiles(warehouse, stream_clean(spark, data_dir))
    return profiles.read_profiles(warehouse)
