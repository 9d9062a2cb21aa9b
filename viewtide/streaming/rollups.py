"""Rollup tables maintained incrementally from the silver stream.

Each `update_` function merges all available data into its table, then stops. Raw viewer sums are
stored alongside the whole-number hours watched because only the sums are additive.
"""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    datediff,
    desc,
    explode,
    get,
    lit,
)

from viewtide.functions.instants import floor_timestamp, shift_timestamp
from viewtide.functions.measures import POLL_INTERVAL, hours_watched, sum_or_zero
from viewtide.operators.cleaning import with_poll_date
from viewtide.operators.ordering import top_rows
from viewtide.operators.totals import platform_totals
from viewtide.operators.trends import UNKNOWN_GENRE
from viewtide.sources.tables import GOLD, LATEST_METRICS
from viewtide.sources.warehouse import POLL_DATE, Table, Warehouse
from viewtide.streaming import sinks
from viewtide.streaming.layers import sum_game_metrics, dated_game_metrics

NEW_RELEASE_DAYS = 90
DAILY_LEADERBOARD_SIZE = 20

_HOUR = timedelta(hours=1)
_VIEWING_METRIC_COLUMNS = {
    "observations": "bigint",
    "viewer_sum": "bigint",
    "hours_watched": "bigint",
}

POLL_GAMES = Table("poll_games", GOLD.columns, POLL_DATE)
POLL_TOTALS = Table(
    "poll_totals", {"timestamp": "timestamp", **LATEST_METRICS.columns}, POLL_DATE
)
SLIDING_GAME_HOURS = Table(
    "sliding_game_hours",
    {"window_start": "timestamp", "game_id": "string", **_VIEWING_METRIC_COLUMNS},
    POLL_DATE,
)
GENRE_AUDIENCE = Table(
    "genre_audience",
    {
        "hour_start": "timestamp",
        "genre": "string",
        "new_release": "boolean",
        **_VIEWING_METRIC_COLUMNS,
    },
    POLL_DATE,
)
STREAMER_DAYS = Table(
    "streamer_days",
    {"language": "string", "user_id": "string", "viewer_sum": "bigint"},
    POLL_DATE,
)
DAILY_TOP_STREAMERS = Table(
    "daily_top_streamers",
    {
        "language": "string",
        "position": "int",
        "user_id": "string",
        "hours_watched": "bigint",
    },
    POLL_DATE,
)


def update_poll_totals(warehouse: Warehouse, silver: DataFrame) -> None:
    """Update the viewer, stream and distinct game counts per poll.

    Distinct counts are not additive, so they are recomputed from merged totals per poll and game.
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        updates = dated_game_metrics(batch)
        partition_filter = sinks.merge_batch(
            warehouse, POLL_GAMES, updates, batch_id, sum_game_metrics
        )
        game_metrics = warehouse.read(POLL_GAMES).where(partition_filter)
        totals = platform_totals(game_metrics, per=["poll_date", "timestamp"])
        warehouse.replace_partitions(POLL_TOTALS, totals)

    required_columns = [
        "timestamp",
        "game_id",
        "game_name",
        "user_id",
        "stream_id",
        "viewer_count",
    ]
    sinks.for_each_batch(
        silver.select(*required_columns), warehouse, POLL_TOTALS, write_batch
    )


def update_sliding_game_hours(warehouse: Warehouse, silver: DataFrame) -> None:
    """Update viewing metrics per game over one-hour windows that slide every 15 minutes."""

    def aggregate_batch(batch: DataFrame) -> DataFrame:
        slotted = batch.withColumn("slot", floor_timestamp("timestamp", POLL_INTERVAL))
        window_starts = (
            shift_timestamp("slot", -POLL_INTERVAL, offset)
            for offset in range(_HOUR // POLL_INTERVAL)
        )
        slot_metrics = _aggregate_viewing_metrics(slotted, "slot", "game_id")
        window_metrics = slot_metrics.withColumn(
            "window_start", explode(array(*window_starts))
        ).drop("slot")
        return with_poll_date(_merge_viewing_metrics(window_metrics), "window_start")

    input_df = silver.select("timestamp", "game_id", "viewer_count")
    sinks.merge_stream(
        input_df, warehouse, SLIDING_GAME_HOURS, aggregate_batch, _merge_viewing_metrics
    )


def update_genre_audience(
    warehouse: Warehouse, silver: DataFrame, catalog: DataFrame
) -> None:
    """Update hourly viewing metrics per primary genre, separating new releases (first 90 days)."""

    def aggregate_batch(batch: DataFrame) -> DataFrame:
        hourly = batch.withColumn("hour_start", floor_timestamp("timestamp", _HOUR))
        game_metrics = with_poll_date(
            _aggregate_viewing_metrics(hourly, "hour_start", "game_id"), "hour_start"
        )
        is_new_release = datediff("poll_date", "released_on").between(
            0, NEW_RELEASE_DAYS
        )
        enriched = game_metrics.join(catalog, "game_id", "left").select(
            "poll_date",
            "hour_start",
            coalesce(get("genres", 0), lit(UNKNOWN_GENRE)).alias("genre"),
            coalesce(is_new_release, lit(False)).alias("new_release"),
            "observations",
            "viewer_sum",
        )
        return _merge_viewing_metrics(enriched)

    input_df = silver.select("timestamp", "game_id", "viewer_count")
    sinks.merge_stream(
        input_df, warehouse, GENRE_AUDIENCE, aggregate_batch, _merge_viewing_metrics
    )


def update_daily_top_streamers(
    warehouse: Warehouse, silver: DataFrame, limit: int = DAILY_LEADERBOARD_SIZE
) -> None:
    """Update the daily leaderboard of most-watched streamers per language.

    Totals are stored for all streamers, since late-arriving rows can move any onto a leaderboard.
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        daily_groups = with_poll_date(batch).groupBy("poll_date", "language", "user_id")
        updates = daily_groups.agg(sum_or_zero("viewer_count").alias("viewer_sum"))
        sum_viewers = sinks.make_sum_combiner("viewer_sum")
        partition_filter = sinks.merge_batch(
            warehouse, STREAMER_DAYS, updates, batch_id, sum_viewers
        )
        totals = _with_hours_watched(
            warehouse.read(STREAMER_DAYS).where(partition_filter)
        )
        sort_order = [desc("hours_watched"), "user_id"]
        leaderboards = top_rows(
            totals, limit, sort_order, per=["poll_date", "language"]
        )
        warehouse.replace_partitions(DAILY_TOP_STREAMERS, leaderboards)

    valid_df = silver.where(col("user_id").isNotNull())
    input_df = valid_df.select("timestamp", "language", "user_id", "viewer_count")
    sinks.for_each_batch(input_df, warehouse, DAILY_TOP_STREAMERS, write_batch)


def _aggregate_viewing_metrics(rows: DataFrame, *keys: str) -> DataFrame:
    return rows.groupBy(*keys).agg(
        count("*").alias("observations"), F.sum("viewer_count").alias("viewer_sum")
    )


def _merge_viewing_metrics(rows: DataFrame) -> DataFrame:
    sum_metrics = sinks.make_sum_combiner("observations", "viewer_sum")
    return _with_hours_watched(sum_metrics(rows.drop("hours_watched")))


def _with_hours_watched(rows: DataFrame) -> DataFrame:
    return rows.withColumn("hours_watched", hours_watched(col("viewer_sum")))
