"""Model training and prediction queries."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from viewtide.models import (
    forecast,
    genres,
    inflation,
    lift,
    peaks,
    recommendations,
    returns,
    segments,
)
from viewtide.operators.filters import filter_before
from viewtide.periods import as_utc
from viewtide.queries.inputs import AS_OF, TRAINING_CUTOFF, read_clean
from viewtide.sources.datasets import read_table


def game_audience_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each game's effect on viewer counts, controlling for streamer popularity."""
    return lift.game_audience_lift(read_clean(spark, data_dir))


def forecast_language_audience(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Forecast hours watched per language on the `as_of` date, using the preceding days."""
    day_start = as_utc(as_of).replace(hour=0, minute=0, second=0, microsecond=0)
    return forecast.forecast_language_audience(read_clean(spark, data_dir), day_start)


def predict_broadcast_peak(
    spark: SparkSession, data_dir: str, learn_until: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Predict the peak viewer count of each new broadcast when it is first observed."""
    return peaks.predict_broadcast_peak(read_clean(spark, data_dir), learn_until)


def predict_streamer_return(
    spark: SparkSession, data_dir: str, learn_until: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Predict each streamer's probability of going live again in the next three days."""
    return returns.predict_streamer_return(read_clean(spark, data_dir), learn_until)


def cluster_streamers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster streamers by audience size, airtime, regularity and game variety."""
    return segments.cluster_streamers(read_clean(spark, data_dir))


def recommend_games(
    spark: SparkSession, data_dir: str, learn_until: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Recommend ten games that each streamer has not played yet."""
    return recommendations.recommend_games(
        filter_before(read_clean(spark, data_dir), learn_until)
    )


def classify_title_genre(
    spark: SparkSession, data_dir: str, learn_until: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Predict a genre for each new title so that streams of uncatalogued games can be counted."""
    catalog_df = read_table(spark, data_dir, "game_catalog")
    return genres.classify_title_genre(
        read_clean(spark, data_dir), catalog_df, learn_until
    )


def detect_inflated_audiences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each broadcast's viewer time series for signs of artificial inflation."""
    return inflation.score_broadcasts(read_clean(spark, data_dir))
