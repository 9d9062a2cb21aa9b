"""Broadcast-level metrics and lifecycle queries."""

from pyspark.sql import DataFrame, SparkSession

from viewtide.operators import broadcasts
from viewtide.queries.inputs import read_clean


def broadcast_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate snapshots into one record per broadcast."""
    return broadcasts.broadcast_summaries(read_clean(spark, data_dir))


def broadcast_game_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each broadcast into contiguous segments of the same game."""
    return broadcasts.game_segments(read_clean(spark, data_dir))


def game_switch_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count game-to-game switches within broadcasts and measure the change in viewers."""
    return broadcasts.switch_flows(read_clean(spark, data_dir))


def audience_build_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute audience ramp-up in 15-minute buckets from the start of a broadcast."""
    return broadcasts.compute_audience_ramp_up(read_clean(spark, data_dir))


def viewer_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect viewer spikes relative to each broadcast's recent baseline."""
    return broadcasts.viewer_spikes(read_clean(spark, data_dir))


def poll_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each poll, count the streams that went live or offline since the previous poll."""
    return broadcasts.poll_turnover(read_clean(spark, data_dir))
