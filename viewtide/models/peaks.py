"""Predict a broadcast's peak viewer count from its first observation."""

from datetime import datetime, timedelta

from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    exp,
    expm1,
    greatest,
    least,
    lit,
    log1p,
    struct,
    try_divide,
    when,
)

from viewtide.functions.instants import elapsed_time
from viewtide.models.linear import fit_linear_score
from viewtide.periods import as_utc
from viewtide.sources.storage import checkpointed

# Audiences ramp up after the start. The model combines these time constants to fit the rate.
_WARM_UP_MINUTES = (10, 40)
_FULLY_WARM_MINUTES = 180


def predict_broadcast_peak(silver: DataFrame, cutoff: datetime) -> DataFrame:
    """Train on rows before `cutoff` and predict peaks for broadcasts first seen at or after it.

    A linear model predicts the log-scale growth from the first viewer count to the peak, based on
    how long the broadcast has been live and on the peaks of the streamer's other broadcasts.
    Predicted growth is capped at the maximum in the training data.
    """
    broadcasts = _with_features(
        checkpointed(_get_first_observations(silver, as_utc(cutoff)))
    )
    past_broadcasts = broadcasts.where(col("log_peak").isNotNull())
    train_df = checkpointed(
        past_broadcasts.select(
            "features", (col("log_peak") - log1p("first_viewers")).alias("label")
        )
    )
    max_growth = train_df.select(F.max("label")).first()[0]
    growth = lit(0.0)
    if max_growth:
        estimator = LinearRegression(
            solver="normal", regParam=1e-4, standardization=False
        )
        growth = least(fit_linear_score(estimator, train_df), lit(max_growth))
    peak = greatest(expm1(log1p("first_viewers") + growth), "first_viewers")
    new_broadcasts = broadcasts.where(col("log_peak").isNull())
    return new_broadcasts.select(
        "stream_id", "first_viewers", peak.alias("predicted_peak")
    )


def _get_first_observations(silver: DataFrame, cutoff: datetime) -> DataFrame:
    """Return each broadcast's first row, and its peak before the cutoff if it was live by then."""
    row = struct(
        "timestamp", -col("viewer_count"), "viewer_count", "user_id", "started_at"
    )
    peak = F.max(when(col("timestamp") < cutoff, col("viewer_count")))
    return (
        silver.where(col("stream_id").isNotNull() & (col("viewer_count") >= 0))
        .groupBy("stream_id")
        .agg(F.min(row).alias("first"), log1p(peak).alias("log_peak"))
        .select(
            "stream_id",
            "first.user_id",
            "first.started_at",
            "first.timestamp",
            col("first.viewer_count").alias("first_viewers"),
            "log_peak",
        )
    )


def _with_features(broadcasts: DataFrame) -> DataFrame:
    """Add the feature vector, excluding each broadcast's own peak from its streamer's history."""
    streamer_stats = broadcasts.groupBy("user_id").agg(
        F.sum("log_peak").alias("peak_sum"), count("log_peak").alias("peaks")
    )
    log_first_viewers = log1p("first_viewers")
    other_peak_count = coalesce(
        col("peaks") - col("log_peak").isNotNull().cast("int"), lit(0)
    )
    mean_log_peak = try_divide(
        col("peak_sum") - coalesce("log_peak", lit(0.0)), other_peak_count
    )
    peak_gap = coalesce(mean_log_peak - log_first_viewers, lit(0.0))
    history_weight = other_peak_count / (other_peak_count + 0.5)
    minutes_live = elapsed_time("started_at", "timestamp", timedelta(minutes=1))
    age = least(greatest(minutes_live, lit(0.0)), lit(_FULLY_WARM_MINUTES))
    decay_terms = [exp(-age / minutes) for minutes in _WARM_UP_MINUTES]
    base_features = [log_first_viewers, exp(-log_first_viewers), *decay_terms]
    history_features = [
        lit(1.0),
        peak_gap,
        greatest(peak_gap, lit(0.0)),
        *base_features,
    ]
    features = array(
        *base_features, *(history_weight * feature for feature in history_features)
    )
    joined = broadcasts.join(streamer_stats, "user_id", "left")
    return joined.withColumn("features", features)
