"""Bronze and silver transformations for landed rows, with optional stricter validation.

A rule is a named condition that a valid row satisfies. A null result counts as a failure. All
filters and projections here support both streaming and batch DataFrames.
"""

from collections.abc import Mapping
from datetime import datetime, timedelta
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bitwise_not,
    col,
    concat_ws,
    count,
    inline,
    isnull,
    lit,
    struct,
    unix_micros,
    when,
)

from viewtide import schemas
from viewtide.functions.instants import floor_timestamp, shift_timestamp, utc_date
from viewtide.functions.iso8601 import is_valid_timestamp, parse_timestamp
from viewtide.functions.text import is_non_empty
from viewtide.periods import as_utc

Rules = Mapping[str, Column]

INGEST_DAYS = 7


def silver_expectations() -> Rules:
    """Return the rules that a bronze row must pass to reach silver.

    `valid_user_id` deliberately accepts rows without a user id, since their viewers still count
    towards the totals. The actual user id check is in `strict_rules`.
    """
    has_timestamp = col("timestamp").isNotNull()
    return {
        "valid_timestamp": has_timestamp,
        "valid_user_id": has_timestamp,
        "valid_started_at_timestamp": is_valid_timestamp("started_at"),
    }


def strict_rules() -> Rules:
    """Return the quarantine rules, keyed by failure reason."""
    return {
        "no_timestamp": col("timestamp").isNotNull(),
        "no_stream_id": is_non_empty("stream_id"),
        "no_user_id": is_non_empty("user_id"),
        "bad_started_at": is_valid_timestamp("started_at"),
        "bad_viewer_count": col("viewer_count") >= 0,
    }


def with_poll_date(rows: DataFrame, timestamp_col: str = "timestamp") -> DataFrame:
    """Add `poll_date`, the UTC date used for table partitioning and daily reporting."""
    return rows.withColumn("poll_date", utc_date(timestamp_col))


def ingest_cutoff(as_of: Column, days: int = INGEST_DAYS) -> Column:
    """Return the earliest poll timestamp to ingest: UTC midnight, `days` days before `as_of`."""
    return shift_timestamp(
        floor_timestamp(as_of, timedelta(days=1)), timedelta(days=-days)
    )


def to_bronze(
    landed: DataFrame,
    as_of: datetime,
    days: int = INGEST_DAYS,
    columns: schemas.Columns = schemas.BRONZE,
) -> DataFrame:
    """Drop landed rows older than the ingest cutoff and select the declared columns."""
    cutoff = ingest_cutoff(lit(as_utc(as_of)), days)
    return landed.where(col("timestamp") >= cutoff).select(*columns)


def filter_valid_rows(rows: DataFrame, rules: Rules) -> DataFrame:
    """Return the rows that pass every rule."""
    return rows.where(reduce(and_, rules.values(), lit(True)))


def filter_invalid_rows(rows: DataFrame, rules: Rules) -> DataFrame:
    """Return the rows that fail any rule, listing all failed rules in `reasons`."""
    failed_rules = (when(~rule.eqNullSafe(True), name) for name, rule in rules.items())
    return rows.withColumn("reasons", concat_ws(",", *failed_rules)).where(
        col("reasons") != ""
    )


def clean(rows: DataFrame, rules: Rules | None = None) -> DataFrame:
    """Drop the rows that fail an expectation and parse `started_at` as a timestamp."""
    valid_df = filter_valid_rows(
        rows, silver_expectations() if rules is None else rules
    )
    return valid_df.withColumn("started_at", parse_timestamp("started_at"))


def to_silver(bronze: DataFrame, rules: Rules | None = None) -> DataFrame:
    """Clean the bronze rows and select the silver columns."""
    return clean(bronze, rules).select(*schemas.SILVER)


def expectation_counts(rows: DataFrame, rules: Rules | None = None) -> DataFrame:
    """Count the rows that pass and fail each rule per date, evaluating rules independently."""
    rule_counts = (
        struct(
            lit(name).alias("expectation"),
            count(when(rule, True)).alias("passed"),
            count("*").alias("judged"),
        )
        for name, rule in (silver_expectations() if rules is None else rules).items()
    )
    daily_counts = (
        with_poll_date(rows)
        .groupBy("poll_date")
        .agg(array(*rule_counts).alias("tallies"))
    )
    return daily_counts.select("poll_date", inline("tallies")).select(
        "poll_date",
        "expectation",
        "passed",
        (col("judged") - col("passed")).alias("failed"),
    )


def union_batches(batches: Mapping[str, DataFrame]) -> DataFrame:
    """Union batches by column name, with nulls for missing columns and the batch key in `layout`."""
    labelled_dfs = (
        rows.select(lit(layout).alias("layout"), "*")
        for layout, rows in batches.items()
    )
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), labelled_dfs
    )


def dedupe_snapshots(rows: DataFrame) -> DataFrame:
    """Deduplicate to one row per stream and poll, with the original row count in `copies`.

    Prefers the latest `landed_at`, then the highest viewer count, then the smallest user and game
    ids, with nulls last. Aggregating instead of using a window combines duplicates before the shuffle.
    """
    sort_key = struct(
        -unix_micros("landed_at"),
        isnull("viewer_count"),
        bitwise_not("viewer_count"),
        isnull("user_id"),
        "user_id",
        isnull("game_id"),
        "game_id",
        "viewer_count",
        "landed_at",
    )
    value_columns = (
        f"kept.{name}" for name in ("user_id", "game_id", "viewer_count", "landed_at")
    )
    return (
        rows.where(col("stream_id").isNotNull())
        .groupBy("stream_id", "timestamp")
        .agg(F.min(sort_key).alias("kept"), count("*").alias("copies"))
        .select("stream_id", "timestamp", *value_columns, "copies")
    )
