"""Time and streamer filters for snapshot rows."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, lit, when

from viewtide.periods import Period, as_utc


def since(df: DataFrame, start: datetime) -> DataFrame:
    """Return the rows at or after `start`, pruning partitions by `poll_date` if present."""
    start = as_utc(start)
    if "poll_date" in df.columns:
        df = df.where(col("poll_date") >= start.date())
    return df.where(col("timestamp") >= start)


def filter_before(df: DataFrame, end: datetime) -> DataFrame:
    """Return the rows before `end`, pruning partitions by `poll_date` if present."""
    end = as_utc(end)
    if "poll_date" in df.columns:
        df = df.where(col("poll_date") <= end.date())
    return df.where(col("timestamp") < end)


def filter_trailing_period(df: DataFrame, period: Period, as_of: datetime) -> DataFrame:
    """Return the rows in a trailing period. It has no upper bound, so polls after `as_of` count."""
    return since(df, period.start(as_of))


def explode_periods(df: DataFrame, as_of: datetime) -> DataFrame:
    """Emit each row once per `period` that contains it, so all three periods share one scan."""
    hour, day, week = (lit(period.label) for period in Period)
    periods = (
        when(col("timestamp") >= Period.HOUR.start(as_of), array(hour, day, week))
        .when(col("timestamp") >= Period.DAY.start(as_of), array(day, week))
        .otherwise(array(week))
    )
    return filter_trailing_period(df, Period.WEEK, as_of).withColumn(
        "period", explode(periods)
    )


def latest_snapshot(df: DataFrame) -> DataFrame:
    """Return the rows from the latest poll."""
    return df.where(col("timestamp") == df.select(F.max("timestamp")).scalar())


def filter_by_streamer(df: DataFrame, user_name: str | None) -> DataFrame:
    """Return the rows that match `user_name` exactly, or all rows if it is None or empty."""
    return df.where(col("user_name") == lit(user_name)) if user_name else df
