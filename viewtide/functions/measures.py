"""Column expressions for audience metrics."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, max_by, struct, unix_micros, when

POLL_MINUTES = 15
POLL_INTERVAL = timedelta(minutes=POLL_MINUTES)
POLL_HOURS = POLL_MINUTES / 60


def hours_watched(viewer_sum: Column, poll_minutes: int = POLL_MINUTES) -> Column:
    """Convert summed viewer counts to whole hours watched, where each count covers one poll interval.

    Decimal arithmetic represents halves exactly, so ties round away from zero.
    """
    return F.round(viewer_sum.cast("decimal(20, 0)") * poll_minutes / 60).cast("long")


def sum_or_zero(column: Column | str) -> Column:
    """Sum a column, returning 0 instead of null if there are no non-null values."""
    return coalesce(F.sum(column), lit(0))


def safe_ratio(numerator: Column, denominator: Column) -> Column:
    """Return `numerator / denominator`, or null if the denominator is not positive."""
    return when(denominator > 0, numerator / denominator)


def peak_timestamp(viewers: Column) -> Column:
    """Return the earliest `timestamp` with the most viewers, or null if all counts are null."""
    sort_key = when(viewers.isNotNull(), struct(viewers, -unix_micros("timestamp")))
    return max_by("timestamp", sort_key)
