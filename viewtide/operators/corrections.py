"""Corrections to reported hours watched for duplicate rows and irregular poll intervals."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, least, lit, when

from viewtide.functions.instants import elapsed_time
from viewtide.functions.measures import POLL_HOURS
from viewtide.operators.ordering import build_timeline
from viewtide.sources.storage import checkpointed

# Viewer counts go stale, so cap how far a poll is forward-filled during a long outage.
MAX_HOURS_PER_POLL = 1.0


def corrected_game_hours(silver: DataFrame) -> DataFrame:
    """Return the reported and corrected hours watched for each game.

    The correction takes the maximum viewer count per stream and poll, and weights each poll by the
    actual time until the next one. Rows without a stream id cannot be deduplicated, so all count.
    """
    viewers = coalesce("viewer_count", lit(0))
    deduped_viewers = when(col("stream_id").isNull(), F.sum(viewers)).otherwise(
        F.max(viewers)
    )
    game_viewers = checkpointed(
        silver.groupBy("game_id", "timestamp", "stream_id")
        .agg(F.sum(viewers).alias("reported"), deduped_viewers.alias("corrected"))
        .groupBy("game_id", "timestamp")
        .agg(F.sum("reported").alias("reported"), F.sum("corrected").alias("corrected"))
    )
    hours_to_next_poll = elapsed_time("timestamp", "next.timestamp", timedelta(hours=1))
    hours = least(
        coalesce(hours_to_next_poll, lit(POLL_HOURS)), lit(MAX_HOURS_PER_POLL)
    )
    polls = build_timeline(game_viewers.select("timestamp").distinct(), "timestamp")
    return (
        game_viewers.join(polls.select("timestamp", hours.alias("hours")), "timestamp")
        .groupBy("game_id")
        .agg(
            (F.sum("reported") * POLL_HOURS).alias("reported_hours"),
            F.sum(col("corrected") * col("hours")).alias("corrected_hours"),
        )
    )
