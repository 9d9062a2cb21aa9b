"""Totals per game and for the whole platform."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    format_number,
    inline,
    lit,
    struct,
)

from viewtide.functions.measures import POLL_MINUTES, hours_watched, sum_or_zero
from viewtide.operators.filters import (
    explode_periods,
    latest_snapshot,
    filter_trailing_period,
)
from viewtide.periods import Period

# Maps each dashboard headline card to its metric column, in left-to-right order.
CARDS = {
    "Current Viewers": "total_viewers",
    "Current Channels": "total_streams",
    "Current Games": "unique_games",
}


def game_metrics(silver: DataFrame) -> DataFrame:
    """Aggregate silver into one gold row per game and poll. All three measures are additive."""
    return silver.groupBy("timestamp", "game_id", "game_name").agg(
        count("user_id").alias("total_streamers"),
        F.sum("viewer_count").alias("total_viewer_count"),
        count("stream_id").alias("total_streams"),
    )


def platform_totals(gold: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    """Sum viewers and streams across all games, and count distinct games."""
    return gold.groupBy(*per).agg(
        F.sum("total_viewer_count").alias("total_viewers"),
        sum_or_zero("total_streams").alias("total_streams"),
        count_distinct("game_id").alias("unique_games"),
    )


def latest_metrics(gold: DataFrame) -> DataFrame:
    """Return one row with the platform totals for the latest poll."""
    return platform_totals(latest_snapshot(gold))


def period_metrics(
    gold: DataFrame,
    period: Period | None,
    as_of: datetime,
    poll_minutes: int = POLL_MINUTES,
) -> DataFrame:
    """Return one row with a period's totals and hours watched.

    Viewers and streams are summed over all polls, so a stream counts once per poll it appears in.
    If `period` is None, one scan returns a row for each period, labelled in the `period` column.
    """
    if period:
        totals = platform_totals(filter_trailing_period(gold, period, as_of))
    else:
        # Null placeholder rows keep empty periods in the output without affecting the totals.
        placeholders = gold.sparkSession.tvf.explode(
            lit([p.label for p in Period])
        ).toDF("period")
        period_df = explode_periods(gold, as_of).unionByName(
            placeholders, allowMissingColumns=True
        )
        totals = platform_totals(period_df, per=["period"])
    return totals.withColumn(
        "hours_watched", hours_watched(col("total_viewers"), poll_minutes)
    )


def headline_cards(latest_totals: DataFrame) -> DataFrame:
    """Unpivot the latest totals to one row per card, with numeric `value` and formatted `content`."""
    cards = (
        struct(
            lit(position).alias("position"),
            lit(title).alias("title"),
            col(metric_col).alias("value"),
            format_number(metric_col, 0).alias("content"),
        )
        for position, (title, metric_col) in enumerate(CARDS.items(), start=1)
    )
    return latest_totals.select(inline(array(*cards)))


def unique_streamers(rows: DataFrame) -> DataFrame:
    """Return the distinct user names, including null if present."""
    return rows.select("user_name").distinct()
