"""Approximate aggregations using mergeable sketches, with bounded memory per group."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    date_add,
    explode,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    sequence,
    when,
    xxhash64,
)

from viewtide.functions.text import tokenize_words
from viewtide.operators.cleaning import with_poll_date
from viewtide.operators.filters import explode_periods

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
FREQUENT_WORD_SHARE = 0.005

# 2^14 HyperLogLog registers: at most 16 kB, with a standard error of 0.8%.
_REGISTER_BITS = 14
# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2000


def game_reach(silver: DataFrame, as_of: datetime) -> DataFrame:
    """Estimate each game's distinct streamers and broadcasts in the last hour, day and week."""
    return (
        explode_periods(silver, as_of)
        .groupBy("period", "game_id")
        .agg(
            hll_sketch_estimate(_distinct_sketch("user_id")).alias("streamers"),
            hll_sketch_estimate(_distinct_sketch("stream_id")).alias("broadcasts"),
        )
    )


def daily_streamer_sketches(silver: DataFrame) -> DataFrame:
    """Build one HyperLogLog `sketch` of streamers per date and language."""
    valid_rows = with_poll_date(silver.where(col("user_id").isNotNull()))
    return valid_rows.groupBy("poll_date", "language").agg(
        _distinct_sketch("user_id").alias("sketch")
    )


def rolling_streamers(sketches: DataFrame) -> DataFrame:
    """Estimate daily and rolling 7-day distinct streamers per language from daily sketches."""
    replicated_sketches = sketches.withColumn("age", explode(sequence(lit(0), lit(6))))
    daily_estimate = when(col("age") == 0, hll_sketch_estimate("sketch"))
    estimates = replicated_sketches.groupBy(
        date_add("poll_date", "age").alias("poll_date"), "language"
    ).agg(
        F.max(daily_estimate).alias("daily_streamers"),
        hll_sketch_estimate(hll_union_agg("sketch")).alias("weekly_streamers"),
    )
    return estimates.dropna(subset="daily_streamers").withColumn(
        "weekly_streamers", greatest("weekly_streamers", "daily_streamers")
    )


def viewer_quantiles(silver: DataFrame) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of each game's viewer counts."""
    estimates = percentile_approx(
        "viewer_count", list(QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return (
        silver.where(col("viewer_count").isNotNull())
        .groupBy("game_id")
        .agg(
            count("*").alias("observations"),
            *(estimates[index].alias(name) for index, name in enumerate(QUANTILES)),
        )
    )


def frequent_title_words(
    clean_df: DataFrame, min_share: float = FREQUENT_WORD_SHARE
) -> DataFrame:
    """Find the frequent title words (heavy hitters) for each date.

    Returns every word with at least `min_share` of all occurrences, and none below half of that.
    The frequent-items sketch is sized for an error under a quarter of `min_share`, so a threshold
    at three quarters of it satisfies both bounds. Only sketches are shuffled, not individual words.
    """
    top_k = lit(round(2 / min_share))
    max_items_tracked = lit(round(20 / min_share))
    daily_counts = (
        with_poll_date(clean_df)
        .select("poll_date", explode(tokenize_words("title")).alias("word"))
        .groupBy("poll_date")
        .agg(
            count("*").alias("all_words"),
            call_function("approx_top_k", col("word"), top_k, max_items_tracked).alias(
                "top"
            ),
        )
    )
    top_words = daily_counts.select(
        "poll_date", "all_words", inline("top").alias("word", "occurrences")
    )
    return top_words.where(
        col("occurrences") >= col("all_words") * (min_share * 0.75)
    ).drop("all_words")


def _distinct_sketch(column: str) -> Column:
    """Aggregate a column into an HLL sketch, hashing first because it would skip empty strings."""
    hashed_value = when(col(column).isNotNull(), xxhash64(column))
    return hll_sketch_agg(hashed_value, _REGISTER_BITS)
