"""Viewership trends by day, hour of the week, genre and tag."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    grouping_id,
    hour,
    lit,
    posexplode_outer,
    row_number,
    unix_date,
    weekday,
    when,
)

from viewtide.functions.instants import LOCAL_TIMEZONE, to_local_time
from viewtide.functions.measures import (
    hours_watched,
    safe_ratio,
    sum_or_zero,
    peak_timestamp,
)
from viewtide.functions.text import normalize_tags
from viewtide.operators.cleaning import with_poll_date
from viewtide.operators.ordering import with_dense_ranks

UNKNOWN_GENRE = "Unknown"


def daily_platform_trend(silver: DataFrame) -> DataFrame:
    """Return daily hours watched, peak viewers, streamers, broadcasts and week-over-week change.

    Grouping sets aggregate by poll, by streamer and by broadcast in one scan. The other two keys
    are null in each set, so counting a key afterwards gives its distinct count.
    """
    keys = ["timestamp", "user_id", "stream_id"]
    grouped_df = (
        with_poll_date(silver)
        .groupingSets([["poll_date", key] for key in keys], "poll_date", *keys)
        .agg(sum_or_zero("viewer_count").alias("viewers"))
    )
    poll_viewers = when(col("timestamp").isNotNull(), col("viewers"))
    daily_totals = grouped_df.groupBy("poll_date").agg(
        hours_watched(F.sum(poll_viewers)).alias("hours_watched"),
        F.max(poll_viewers).alias("peak_viewers"),
        peak_timestamp(poll_viewers).alias("peak_at"),
        count("user_id").alias("streamers"),
        count("stream_id").alias("broadcasts"),
    )
    weekday_window = Window.partitionBy(weekday("poll_date")).orderBy(
        unix_date("poll_date")
    )
    prior_week_hours = F.max("hours_watched").over(weekday_window.rangeBetween(-7, -7))
    return daily_totals.withColumn(
        "weekly_change", col("hours_watched") - prior_week_hours
    )


def audience_by_hour_of_week(
    silver: DataFrame, timezone: str = LOCAL_TIMEZONE
) -> DataFrame:
    """Average each language's viewers and streams per poll, by local weekday (Monday = 1) and hour.

    Polls with no rows for a language count as zero in its averages.
    """
    local_time = to_local_time("timestamp", timezone)
    time_cols = {"weekday": weekday(local_time) + 1, "local_hour": hour(local_time)}
    is_first_in_poll = (
        row_number().over(Window.partitionBy("timestamp").orderBy("language")) == 1
    )
    hourly_totals = (
        silver.groupBy("timestamp", "language")
        .agg(F.sum("viewer_count").alias("viewers"), count("*").alias("streams"))
        .withColumns({**time_cols, "opens_poll": is_first_in_poll})
        .groupBy("language", *time_cols)
        .agg(
            sum_or_zero("viewers").alias("viewers"),
            F.sum("streams").alias("streams"),
            F.sum(count_if("opens_poll"))
            .over(Window.partitionBy(*time_cols))
            .alias("polls"),
        )
    )
    return hourly_totals.select(
        "language",
        *time_cols,
        "polls",
        (col("viewers") / col("polls")).alias("avg_viewers"),
        (col("streams") / col("polls")).alias("avg_streams"),
    )


def audience_cube(silver: DataFrame) -> DataFrame:
    """Return totals for every combination of date, game and language, and for all their rollups.

    `rolled_up` is a bitmask of the rolled-up dimensions (date = 4, game = 2, language = 1), which
    distinguishes subtotals from groups with a null key. Rows are pre-aggregated by streamer and
    dimensions before the cube expands them eightfold.
    """
    dimensions = ["poll_date", "game_id", "language"]
    return (
        with_poll_date(silver)
        .groupBy(*dimensions, "user_id")
        .agg(count("*").alias("observations"), F.sum("viewer_count").alias("viewers"))
        .cube(*dimensions)
        .agg(
            grouping_id().cast("int").alias("rolled_up"),
            F.sum("observations").alias("observations"),
            count_distinct("user_id").alias("streamers"),
            hours_watched(F.sum("viewers")).alias("hours_watched"),
        )
        .select("rolled_up", *dimensions, "observations", "streamers", "hours_watched")
    )


def genre_trends(silver: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return each genre's hours watched, games, streamers and share of the audience per date.

    A game counts fully for each of its genres, so a date's shares can add up to more than 1.
    """
    game_genres = catalog.select(
        "game_id", array_distinct(array_compact("genres")).alias("genres")
    )
    viewer_totals = (
        with_poll_date(silver)
        .groupBy("poll_date", "game_id", "user_id")
        .agg(F.sum("viewer_count").alias("viewers"))
    )
    genre_rows = viewer_totals.join(game_genres, "game_id", "left").select(
        *viewer_totals.columns, posexplode_outer("genres").alias("genre_no", "genre")
    )
    first_genre_viewers = when(coalesce("genre_no", lit(0)) == 0, col("viewers"))
    daily_total = F.sum(F.sum(first_genre_viewers)).over(
        Window.partitionBy("poll_date")
    )
    return (
        genre_rows.fillna({"genre": UNKNOWN_GENRE})
        .groupBy("poll_date", "genre")
        .agg(
            hours_watched(sum_or_zero("viewers")).alias("hours_watched"),
            count_distinct("game_id").alias("games"),
            count_distinct("user_id").alias("streamers"),
            safe_ratio(sum_or_zero("viewers"), daily_total).alias("share"),
        )
    )


def tag_leaderboard(clean_df: DataFrame) -> DataFrame:
    """Rank tags by hours watched. A row counts once per distinct tag (case-insensitive).

    Streamers keep the same tags for hours, so rows are pre-aggregated before tags are exploded.
    """
    tag_totals = (
        clean_df.groupBy("user_id", "tags")
        .agg(F.sum("viewer_count").alias("viewers"))
        .withColumn("tag", explode(normalize_tags("tags")))
        .groupBy("tag")
        .agg(
            hours_watched(sum_or_zero("viewers")).alias("hours_watched"),
            count_distinct("user_id").alias("streamers"),
        )
    )
    return with_dense_ranks(tag_totals, {"rank_by_hours_watched": "hours_watched"})
