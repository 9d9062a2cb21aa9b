"""Per-game audience breakdowns by streamer, and week-over-week trends."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, coalesce, col, count, desc, lit, when

from viewtide.functions.measures import hours_watched, safe_ratio, sum_or_zero
from viewtide.functions.text import is_non_empty
from viewtide.operators.filters import since
from viewtide.operators.ordering import top_rows, with_dense_ranks
from viewtide.periods import Period


def filter_known_user_and_game(silver: DataFrame) -> DataFrame:
    """Return the rows with a non-null `user_id` and a non-empty `game_id`."""
    return silver.where(col("user_id").isNotNull() & is_non_empty("game_id"))


def week_over_week(silver: DataFrame, as_of: datetime) -> DataFrame:
    """Compare each game's hours watched and rank in the last week with the week before.

    A game's rank is null for a week in which nobody streamed it.
    """
    week_start = Period.WEEK.start(as_of)
    is_current_week = col("timestamp") >= week_start

    def sum_hours(in_week: Column) -> Column:
        return hours_watched(F.sum(when(in_week, coalesce("viewer_count", lit(0)))))

    weekly_hours = (
        since(silver, Period.WEEK.start(week_start))
        .where(is_non_empty("game_id"))
        .groupBy("game_id")
        .agg(
            sum_hours(is_current_week).alias("now"),
            sum_hours(~is_current_week).alias("before"),
        )
    )
    current_hours = coalesce("now", lit(0))
    previous_hours = coalesce("before", lit(0))
    return with_dense_ranks(
        weekly_hours, {"rank_now": "now", "rank_before": "before"}
    ).select(
        "game_id",
        current_hours.alias("hours_now"),
        previous_hours.alias("hours_before"),
        safe_ratio(current_hours - previous_hours, previous_hours).alias("growth"),
        when(col("now").isNotNull(), col("rank_now")).alias("rank_now"),
        when(col("before").isNotNull(), col("rank_before")).alias("rank_before"),
    )


def top_streamers_per_game(silver: DataFrame, limit: int = 10) -> DataFrame:
    """Return each game's top streamers by summed viewers, with their share of the game's total."""
    viewer_sums = _sum_viewers_by_game_and_user(silver)
    top_streamers = top_rows(
        viewer_sums, limit, [desc("viewer_sum"), "user_id"], per=["game_id"]
    )
    totals = viewer_sums.groupBy("game_id").agg(F.sum("viewer_sum").alias("total"))
    share = safe_ratio(col("viewer_sum"), col("total")).alias("share")
    return top_streamers.join(totals, "game_id").select(
        "game_id", "position", "user_id", "viewer_sum", share
    )


def audience_concentration(silver: DataFrame) -> DataFrame:
    """Measure how concentrated each game's viewership is among its streamers.

    Returns the top streamer's share, the minimum number of streamers covering half the viewership,
    and the Gini coefficient. Streamers with equal viewer sums form one tier, and only tiers are
    sorted; a game with total T has at most sqrt(2T) tiers. The Gini numerator weights each sum by
    the number of streamers below it minus the number above, which avoids a pairwise self-join.
    """
    tiers = (
        _sum_viewers_by_game_and_user(silver.where(col("viewer_count") > 0))
        .groupBy("game_id", "viewer_sum")
        .agg(count("*").alias("size"))
    )
    viewer_sum = col("viewer_sum")
    tier_size = col("size")
    game_window = Window.partitionBy("game_id")
    running_window = game_window.orderBy(viewer_sum.desc())
    tier_stats = tiers.withColumns(
        {
            "streamers": F.sum(tier_size).over(game_window),
            "total": F.sum(viewer_sum * tier_size).over(game_window),
            "streamers_above": F.sum(tier_size).over(running_window) - tier_size,
            "viewers_above": F.sum(viewer_sum * tier_size).over(running_window)
            - viewer_sum * tier_size,
        }
    )
    num_streamers = col("streamers")
    total = col("total")
    num_above = col("streamers_above")
    num_below = num_streamers - num_above - tier_size
    remaining_to_half = total / 2 - col("viewers_above")
    reaches_half = (remaining_to_half > 0) & (
        remaining_to_half <= viewer_sum * tier_size
    )
    streamers_for_half = when(
        reaches_half, num_above + ceil(remaining_to_half / viewer_sum)
    )
    return tier_stats.groupBy("game_id", "streamers").agg(
        F.max(viewer_sum / total).alias("top_share"),
        F.min(streamers_for_half).alias("streamers_for_half"),
        F.sum(
            (viewer_sum * tier_size / total) * ((num_below - num_above) / num_streamers)
        ).alias("gini"),
    )


def _sum_viewers_by_game_and_user(silver: DataFrame) -> DataFrame:
    grouped = filter_known_user_and_game(silver).groupBy("game_id", "user_id")
    return grouped.agg(sum_or_zero("viewer_count").alias("viewer_sum"))
