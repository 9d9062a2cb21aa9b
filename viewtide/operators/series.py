"""Viewer time series for the platform and for individual streamers."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count_distinct,
    date_add,
    desc,
    explode,
    lit,
    sequence,
    when,
)

from viewtide.functions.instants import (
    format_chart_label,
    elapsed_time,
    floor_timestamp,
    shift_timestamp,
    utc_date,
)
from viewtide.functions.measures import POLL_INTERVAL, sum_or_zero
from viewtide.functions.text import is_non_empty
from viewtide.operators.filters import filter_by_streamer, filter_trailing_period
from viewtide.operators.ordering import build_timeline
from viewtide.periods import Period
from viewtide.sources.storage import broadcast_if_small

SLOTS_PER_DAY = timedelta(days=1) // POLL_INTERVAL


def viewer_series(
    silver: DataFrame, as_of: datetime, streamer: str | None = None
) -> DataFrame:
    """Return total viewers per poll over the trailing week, for the platform or one streamer."""
    week_df = filter_by_streamer(
        filter_trailing_period(silver, Period.WEEK, as_of), streamer
    )
    return _format_for_chart(_audience_per_poll(week_df))


def top_streamer_series(silver: DataFrame, as_of: datetime) -> DataFrame:
    """Return the viewer series for the most watched user name in the trailing week."""
    week_df = filter_trailing_period(silver, Period.WEEK, as_of).where(
        is_non_empty("user_name")
    )
    viewer_totals = week_df.groupBy("user_name").agg(
        F.sum("viewer_count").alias("viewers")
    )
    top_streamer = (
        viewer_totals.orderBy(desc("viewers"), "user_name").limit(1).select("user_name")
    )
    streamer_rows = week_df.where(col("user_name") == top_streamer.scalar())
    return _format_for_chart(
        _audience_per_poll(streamer_rows, "user_name"), "user_name"
    )


def requested_terms(requests: DataFrame, kind: str) -> DataFrame:
    """Return the distinct terms in dashboard requests of the given kind, treating null as empty."""
    matching_requests = requests.where(col("kind") == kind)
    return matching_requests.select(coalesce("term", lit("")).alias("term")).distinct()


def series_for_terms(silver: DataFrame, terms: DataFrame, as_of: datetime) -> DataFrame:
    """Return the trailing week's series per `term`: an exact user name, or empty for the platform.

    The platform series is aggregated separately, since the empty term would otherwise be a skewed
    join key matching every row.
    """
    terms = broadcast_if_small(terms)
    week_df = filter_trailing_period(silver, Period.WEEK, as_of)
    named_rows = week_df.where(is_non_empty("user_name")).withColumnRenamed(
        "user_name", "term"
    )
    streamer_series = _audience_per_poll(
        named_rows.join(terms, "term", "left_semi"), "term"
    )
    platform_series = _audience_per_poll(
        week_df.where(terms.where(col("term") == "").exists())
    )
    return streamer_series.unionByName(platform_series.withColumn("term", lit("")))


def gap_filled_series(silver: DataFrame) -> DataFrame:
    """Resample total viewers to one row per poll interval, from the first poll to the last.

    Slots with multiple polls use their mean, and empty slots are linearly interpolated.
    `daily_average` is the trailing 24-hour moving average, including the current slot.
    """
    observed_slots = silver.groupBy(
        floor_timestamp("timestamp", POLL_INTERVAL).alias("slot")
    ).agg(
        count_distinct("timestamp").alias("polls"),
        (sum_or_zero("viewer_count") / count_distinct("timestamp")).alias("viewers"),
    )
    num_steps = coalesce(
        elapsed_time("slot", "next.slot", POLL_INTERVAL).cast("long"), lit(1)
    )
    slope = (coalesce("next.viewers", "viewers") - col("viewers")) / num_steps
    steps = build_timeline(observed_slots, "slot").withColumn(
        "step", explode(sequence(lit(0), num_steps - 1))
    )
    interpolated_slots = steps.select(
        shift_timestamp("slot", POLL_INTERVAL, col("step")).alias("slot"),
        when(col("step") == 0, col("polls")).otherwise(0).alias("polls"),
        (col("viewers") + slope * col("step")).alias("viewers"),
    )
    return _with_daily_average(interpolated_slots)


def _with_daily_average(slots: DataFrame) -> DataFrame:
    """Add a 24-hour moving average, replicating slots to the next day to allow partitioning by day."""
    slot_date = utc_date("slot")
    replicated_slots = slots.withColumn(
        "day", explode(array(slot_date, date_add(slot_date, 1)))
    )
    trailing_window = (
        Window.partitionBy("day").orderBy("slot").rowsBetween(1 - SLOTS_PER_DAY, 0)
    )
    averaged_slots = replicated_slots.withColumn(
        "daily_average", avg("viewers").over(trailing_window)
    )
    return averaged_slots.where(col("day") == slot_date).drop("day")


def _audience_per_poll(df: DataFrame, *per: str) -> DataFrame:
    return df.groupBy(*per, "timestamp").agg(
        F.sum("viewer_count").alias("total_viewers")
    )


def _format_for_chart(series: DataFrame, *per: str) -> DataFrame:
    label = format_chart_label("timestamp").alias("label")
    return series.select(*per, "timestamp", label, "total_viewers").orderBy("timestamp")
