"""Daily profiling of landed columns, to detect feed issues that row-level validation misses."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    col,
    count,
    greatest,
    isnull,
    lag,
    least,
    lit,
    struct,
    when,
)

from viewtide import schemas
from viewtide.functions.measures import sum_or_zero
from viewtide.operators.cleaning import with_poll_date
from viewtide.sources.storage import broadcast_if_small

PROFILED_COLUMNS = tuple(name for name in schemas.BRONZE if name != "timestamp")


def value_drift(
    landed: DataFrame, columns: Sequence[str] = PROFILED_COLUMNS
) -> DataFrame:
    """Count each column's null, empty and distinct values per date, and measure their `drift`.

    Drift is the total variation distance (0 to 1) from the value distribution on the previous date
    with data. It equals one minus the overlap of the two distributions, so values that disappear
    need no rows. Values are counted before the shuffle, and a window partition has one row per date.
    """
    dated_df = with_poll_date(landed.dropna(subset="timestamp"))
    row_count = count("*").alias("row_count")
    previous_totals = lag(struct("poll_date", row_count)).over(
        Window.orderBy("poll_date")
    )
    daily_totals = dated_df.groupBy("poll_date").agg(
        row_count, previous_totals.alias("last")
    )
    string_df = dated_df.select(
        "poll_date", *(col(name).cast("string") for name in columns)
    )
    long_df = string_df.unpivot("poll_date", list(columns), "column_name", "value")
    value_counts = (
        long_df.groupBy(*long_df.columns)
        .count()
        .join(broadcast_if_small(daily_totals), "poll_date")
    )

    value_window = Window.partitionBy("column_name", "value").orderBy("poll_date")
    on_previous_date = lag("poll_date").over(value_window) == col("last.poll_date")
    previous_share = lag("count").over(value_window) / col("last.row_count")
    overlap = when(
        on_previous_date, least(col("count") / col("row_count"), previous_share)
    )
    drift = greatest(1 - sum_or_zero("common"), lit(0.0))
    return (
        value_counts.withColumn("common", overlap)
        .groupBy("poll_date", "column_name", "row_count")
        .agg(
            sum_or_zero(when(isnull("value"), col("count"))).alias("null_rows"),
            sum_or_zero(when(col("value") == "", col("count"))).alias("empty_rows"),
            count("value").alias("distinct_values"),
            when(count("last") > 0, drift).alias("drift"),
        )
    )
