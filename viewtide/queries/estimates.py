"""Approximate queries that trade a small, bounded error for much lower cost."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from viewtide.operators import similarity, sketches
from viewtide.queries.inputs import AS_OF, read_clean
from viewtide.sources.warehouse import POLL_DATE, Table, Warehouse

STREAMER_SKETCHES = Table(
    "streamer_sketches", {"language": "string", "sketch": "binary"}, POLL_DATE
)


def approx_game_reach(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Estimate each game's distinct streamers and broadcasts in the last hour, day and week."""
    return sketches.game_reach(read_clean(spark, data_dir), as_of)


def approx_rolling_streamers(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write a sketch per date and language, then estimate daily and weekly distinct streamers."""
    warehouse = Warehouse(spark, out_dir)
    daily_sketches_df = sketches.daily_streamer_sketches(read_clean(spark, data_dir))
    warehouse.replace_partitions(STREAMER_SKETCHES, daily_sketches_df)
    return sketches.rolling_streamers(warehouse.read(STREAMER_SKETCHES))


def approx_viewer_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of stream viewer counts for each game."""
    return sketches.viewer_quantiles(read_clean(spark, data_dir))


def approx_frequent_title_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent words in stream titles for each day."""
    return sketches.frequent_title_words(read_clean(spark, data_dir))


def approx_similar_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of games with highly overlapping sets of streamers."""
    return similarity.similar_games(read_clean(spark, data_dir))
