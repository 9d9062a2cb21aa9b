"""K-means segmentation of streamers by audience, airtime, regularity and game variety."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, count, lit, log1p, stddev_pop, struct

from viewtide.operators.cleaning import with_poll_date
from viewtide.sources.storage import checkpointed

NUM_SEGMENTS = 6
MAX_STEPS = 2000
FEATURE_COLUMNS = ("avg_viewers", "polls", "active_days", "games")


def cluster_streamers(
    silver: DataFrame, num_segments: int = NUM_SEGMENTS, seed: int = 0
) -> DataFrame:
    """Return each streamer's features and `segment`, using k-means on standardized log features.

    Raises ArithmeticError if k-means does not converge within `MAX_ITERATIONS`.
    """
    streamers = checkpointed(build_streamer_features(silver))
    if streamers.isEmpty():
        return streamers.withColumn("segment", lit(0))
    features_df = streamers.withColumn("features", _standardize_features(streamers))
    # The block solver fails when there are fewer distinct points than segments.
    model = KMeans(k=num_segments, seed=seed, maxIter=MAX_STEPS, solver="row").fit(
        features_df
    )
    if model.summary.numIter >= MAX_STEPS:
        raise ArithmeticError(f"K-means did not converge in {MAX_STEPS} steps")
    return (
        model.transform(features_df)
        .drop("features")
        .withColumnRenamed("prediction", "segment")
    )


def build_streamer_features(silver: DataFrame) -> DataFrame:
    """Return each streamer's average viewers and distinct counts of polls, dates and games.

    Grouping sets aggregate a streamer's rows by each of the three keys in a single scan, so counting
    a key afterwards gives its distinct count.
    """
    keys = ["timestamp", "poll_date", "game_id"]
    valid_df = silver.where(F.col("user_id").isNotNull() & (F.col("viewer_count") >= 0))
    return (
        with_poll_date(valid_df)
        .groupingSets([["user_id", key] for key in keys], "user_id", *keys)
        .agg(F.sum("viewer_count").alias("viewers"), count("*").alias("rows"))
        .groupBy("user_id")
        .agg(
            (F.sum("viewers") / F.sum("rows")).alias("avg_viewers"),
            count("timestamp").alias("polls"),
            count("poll_date").alias("active_days"),
            count("game_id").alias("games"),
        )
    )


def _standardize_features(streamers: DataFrame) -> Column:
    log_features = [log1p(name) for name in FEATURE_COLUMNS]
    stats = streamers.select(
        *(struct(avg(col), stddev_pop(col)) for col in log_features)
    ).first()
    scaled = (
        (col - mean) / stddev if stddev > 1e-9 else lit(0.0)
        for col, (mean, stddev) in zip(log_features, stats, strict=True)
    )
    return array_to_vector(array(*scaled))
