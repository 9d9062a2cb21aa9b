"""Day-ahead hourly forecast of hours watched per language."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    explode,
    expm1,
    greatest,
    least,
    lit,
    log1p,
    percentile_approx,
    pmod,
    sequence,
    weekday,
    when,
)

from viewtide.functions.instants import (
    elapsed_time,
    floor_timestamp,
    shift_timestamp,
    utc_date,
)
from viewtide.functions.measures import POLL_HOURS
from viewtide.operators.filters import filter_before
from viewtide.periods import as_utc
from viewtide.sources.storage import checkpointed

HALF_LIFE = timedelta(days=7)
OTHER_DAY_TYPE_WEIGHT = 0.25
NEIGHBOUR_HOUR_WEIGHT = 0.25

_HOUR = timedelta(hours=1)


def forecast_language_audience(silver: DataFrame, day_start: datetime) -> DataFrame:
    """Forecast the 24 hours from the hour-aligned `day_start`, using only the rows before it.

    Each hour's forecast is a weighted mean of the same hour on earlier days, computed on a log
    scale so that one big event does not dominate. Recent days and days of the same type (weekday
    or weekend) get more weight, and neighbouring hours add some smoothing. Past hours are
    normalized to the median poll count, so missing or duplicate polls are not mistaken for changes
    in viewership.
    """
    start = lit(as_utc(day_start))
    audiences = checkpointed(
        filter_before(silver, day_start)
        .groupBy("timestamp", "language")
        .agg(F.sum(greatest("viewer_count", lit(0))).alias("viewers"))
        .withColumn("past_hour", floor_timestamp("timestamp", _HOUR))
    )
    weights = _compute_hour_weights(audiences, start)
    total_weights = weights.groupBy("hour_no").agg(
        F.sum("weight").alias("total_weight")
    )
    weighted_sums = (
        audiences.groupBy("language", "past_hour")
        .agg(F.sum("viewers").alias("viewers"))
        .join(weights, "past_hour")
        .groupBy("language", "hour_no")
        .agg(F.sum(log1p(col("viewers") * col("scale")) * col("weight")).alias("level"))
        .join(total_weights, "hour_no")
    )
    languages = audiences.select("language").dropna().distinct()
    language_hours = languages.withColumn("hour_no", explode(sequence(lit(0), lit(23))))
    forecast = coalesce(expm1(col("level") / col("total_weight")), lit(0.0))
    return language_hours.join(weighted_sums, ["language", "hour_no"], "left").select(
        "language",
        shift_timestamp(start, _HOUR, col("hour_no")).alias("hour_start"),
        forecast.alias("forecast_hours"),
    )


def _compute_hour_weights(audiences: DataFrame, start: Column) -> DataFrame:
    """Compute the weight of each observed past hour for each `hour_no` of the forecast.

    `scale` converts the past hour's viewer sum to hours watched.
    """
    poll_counts = audiences.groupBy("past_hour").agg(
        count_distinct("timestamp").alias("polls")
    )
    hour_no = pmod(
        elapsed_time(start, "past_hour", _HOUR).cast("int") + col("offset"), lit(24)
    )
    is_same_day_type = _is_weekend(col("past_hour")) == _is_weekend(
        shift_timestamp(start, _HOUR, hour_no)
    )
    age = least(elapsed_time("past_hour", start, HALF_LIFE), lit(100.0))
    weight = (
        F.pow(0.5, age)
        * when(is_same_day_type, 1.0).otherwise(OTHER_DAY_TYPE_WEIGHT)
        * when(col("offset") == 0, 1.0).otherwise(NEIGHBOUR_HOUR_WEIGHT)
    )
    with_offsets = poll_counts.withColumn("offset", explode(lit([-1, 0, 1])))
    median_polls = poll_counts.select(percentile_approx("polls", 0.5)).scalar()
    return with_offsets.select(
        "past_hour",
        (median_polls / col("polls") * POLL_HOURS).alias("scale"),
        hour_no.alias("hour_no"),
        weight.alias("weight"),
    )


def _is_weekend(timestamp: Column) -> Column:
    return weekday(utc_date(timestamp)) >= 5
