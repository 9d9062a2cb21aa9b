"""Audience and game metrics within individual broadcasts.

Rows are first deduplicated to one per stream and poll, using an aggregation with map-side combine.
However skewed a stream id is, its window partition then contains at most one row per poll.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    floor,
    greatest,
    lag,
    least,
    lit,
    max_by,
    when,
)

from viewtide.functions.instants import elapsed_time
from viewtide.functions.measures import (
    POLL_INTERVAL,
    POLL_MINUTES,
    safe_ratio,
    peak_timestamp,
)
from viewtide.functions.text import is_non_empty
from viewtide.operators.ordering import build_timeline

SPIKE_FACTOR = 3
SPIKE_MARGIN = 50


def broadcast_window() -> WindowSpec:
    """Return a window partitioned by stream and ordered by poll timestamp."""
    return Window.partitionBy("stream_id").orderBy("timestamp")


def audience_curves(silver: DataFrame) -> DataFrame:
    """Return the maximum valid viewer count (`viewers`) and earliest start per stream and poll."""
    valid_df = silver.where(col("stream_id").isNotNull() & (col("viewer_count") >= 0))
    return valid_df.groupBy("stream_id", "timestamp").agg(
        F.max("viewer_count").alias("viewers"), F.min("started_at").alias("started_at")
    )


def compute_audience_ramp_up(silver: DataFrame) -> DataFrame:
    """Average the audience by time since the broadcast started, bucketed by poll interval.

    Large channels stay live for longer, which inflates `avg_viewers` late in a broadcast.
    `avg_share_of_peak` normalizes each broadcast by its own peak, so it is independent of size.
    """
    stream_window = Window.partitionBy("stream_id")
    bucket = floor(
        elapsed_time(
            F.min("started_at").over(stream_window), "timestamp", POLL_INTERVAL
        )
    )
    observations = audience_curves(silver).select(
        "viewers",
        (greatest(bucket, lit(0)) * POLL_MINUTES).alias("minutes_live"),
        safe_ratio(col("viewers"), F.max("viewers").over(stream_window)).alias(
            "share_of_peak"
        ),
    )
    return observations.groupBy("minutes_live").agg(
        count("*").alias("observations"),
        avg("viewers").alias("avg_viewers"),
        avg("share_of_peak").alias("avg_share_of_peak"),
    )


def broadcast_summaries(silver: DataFrame) -> DataFrame:
    """Return one row per broadcast: streamer, duration, peak and mean audience, number of games.

    Grouping sets aggregate each stream's rows by poll, by user and by game in a single scan. A
    group's other two keys are null, so counting a key afterwards gives its distinct count.
    """
    keys = ["timestamp", "user_id", "game_id"]
    groups = (
        silver.where(col("stream_id").isNotNull())
        .groupingSets([["stream_id", key] for key in keys], "stream_id", *keys)
        .agg(
            F.max("viewer_count").alias("viewers"),
            F.min("started_at").alias("started_at"),
        )
    )
    viewers = when(col("timestamp").isNotNull(), col("viewers"))
    minutes = elapsed_time(
        F.min("started_at"), F.max("timestamp"), timedelta(minutes=1)
    )
    return groups.groupBy("stream_id").agg(
        F.min("user_id").alias("user_id"),
        F.min("started_at").alias("started_at"),
        F.max("timestamp").alias("last_seen"),
        greatest(minutes, lit(0.0)).alias("minutes_live"),
        count("timestamp").alias("polls"),
        F.max(viewers).alias("peak_viewers"),
        avg(viewers).alias("avg_viewers"),
        peak_timestamp(viewers).alias("peak_at"),
        count_if(is_non_empty("game_id")).alias("games"),
    )


def game_segments(silver: DataFrame) -> DataFrame:
    """Split each broadcast into numbered single-game segments. Missed polls do not end a segment."""
    is_segment_start = ~col("game_id").eqNullSafe(
        lag("game_id").over(broadcast_window())
    )
    return (
        _deduplicate_stream_polls(silver)
        .withColumn("opens_segment", is_segment_start)
        .withColumn(
            "segment_no", count_if("opens_segment").over(broadcast_window()).cast("int")
        )
        .groupBy("stream_id", "segment_no", "game_id")
        .agg(
            F.min("timestamp").alias("first_seen"),
            F.max("timestamp").alias("last_seen"),
            count("*").alias("polls"),
            F.max("viewers").alias("peak_viewers"),
        )
    )


def game_switches(silver: DataFrame) -> DataFrame:
    """Return one row for each game change between consecutive polls of a broadcast."""
    transitions = _deduplicate_stream_polls(silver).select(
        "stream_id",
        lag("game_id").over(broadcast_window()).alias("from_game_id"),
        col("game_id").alias("to_game_id"),
        (col("viewers") - lag("viewers").over(broadcast_window())).alias(
            "viewer_change"
        ),
    )
    return transitions.where(col("from_game_id") != col("to_game_id"))


def switch_flows(silver: DataFrame) -> DataFrame:
    """Return the switch count, broadcast count and net viewer change per ordered pair of games."""
    return (
        game_switches(silver)
        .groupBy("from_game_id", "to_game_id")
        .agg(
            count("*").alias("switches"),
            count_distinct("stream_id").alias("broadcasts"),
            F.sum("viewer_change").alias("viewer_change"),
        )
    )


def switch_graph(silver: DataFrame) -> DataFrame:
    """Return the switches as directed edges between games: `source`, `target` and `weight`."""
    endpoints = col("from_game_id").alias("source"), col("to_game_id").alias("target")
    return game_switches(silver).groupBy(*endpoints).agg(count("*").alias("weight"))


def viewer_spikes(
    silver: DataFrame, factor: int = SPIKE_FACTOR, margin: int = SPIKE_MARGIN
) -> DataFrame:
    """Return polls where a stream's viewers reach both `baseline * factor` and `baseline + margin`.

    The `baseline` is the median of the previous three polls, so it is robust to a single outlier.
    """
    lag1, lag2, lag3 = (
        lag("viewers", offset).over(broadcast_window()) for offset in (1, 2, 3)
    )
    median = greatest(least(lag1, lag2), least(greatest(lag1, lag2), lag3))
    viewers = col("viewers")
    baseline = col("baseline")
    return (
        audience_curves(silver)
        .withColumn("baseline", when(lag3.isNotNull(), median))
        .where((viewers >= baseline * factor) & (viewers >= baseline + margin))
        .drop("started_at")
    )


def poll_turnover(silver: DataFrame) -> DataFrame:
    """Count live streams per poll, and those that appeared or disappeared since the previous poll.

    A lag gives the time each stream was last seen. A poll's most recently seen streams count as
    retained if that time matches the previous poll. This avoids a self-join between snapshots.
    """
    polls = (
        silver.where(col("stream_id").isNotNull())
        .select("stream_id", "timestamp")
        .distinct()
        .withColumn("last_seen", lag("timestamp").over(broadcast_window()))
        .groupBy("timestamp", "last_seen")
        .agg(count("*").alias("streams"))
        .groupBy("timestamp")
        .agg(
            F.sum("streams").alias("live"),
            F.max("last_seen").alias("last_seen"),
            max_by("streams", "last_seen").alias("seen_then"),
        )
    )
    is_consecutive = col("last_seen") == col("previous.timestamp")
    retained_count = when(is_consecutive, col("seen_then")).otherwise(0)
    return build_timeline(polls, "timestamp").select(
        "timestamp",
        "live",
        (col("live") - retained_count).alias("appeared"),
        (coalesce("previous.live", lit(0)) - retained_count).alias("disappeared"),
    )


def _deduplicate_stream_polls(silver: DataFrame) -> DataFrame:
    """Return one row per stream and poll, with the minimum game id and maximum viewer count."""
    return (
        silver.where(col("stream_id").isNotNull() & is_non_empty("game_id"))
        .groupBy("stream_id", "timestamp")
        .agg(F.min("game_id").alias("game_id"), F.max("viewer_count").alias("viewers"))
    )
