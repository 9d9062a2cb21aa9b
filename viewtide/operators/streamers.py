"""Streamer retention, name history and identity resolution."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    datediff,
    lag,
    lead,
    lit,
    row_number,
)

from viewtide.functions.text import is_non_empty
from viewtide.graphs.components import connected_components
from viewtide.operators.cleaning import with_poll_date
from viewtide.sources.storage import checkpointed


def retention_cohorts(silver: DataFrame) -> DataFrame:
    """Group streamers into cohorts by first-seen date and compute each cohort's daily retention."""
    valid_rows = with_poll_date(silver.where(col("user_id").isNotNull()))
    active_counts = (
        valid_rows.select("user_id", "poll_date")
        .distinct()
        .withColumn(
            "cohort_date", F.min("poll_date").over(Window.partitionBy("user_id"))
        )
        .groupBy(
            "cohort_date", datediff("poll_date", "cohort_date").alias("day_offset")
        )
        .agg(count("*").alias("active_streamers"))
    )
    # The whole cohort is active on its first day, so the maximum count is the cohort size.
    cohort_size = F.max("active_streamers").over(Window.partitionBy("cohort_date"))
    return active_counts.withColumns(
        {"cohort_size": cohort_size, "retention": col("active_streamers") / cohort_size}
    )


def name_sightings(rows: DataFrame) -> DataFrame:
    """Return one name per user and poll, taking the minimum if rows conflict."""
    valid_rows = rows.dropna(subset=["user_id", "user_name"])
    return valid_rows.groupBy("user_id", "timestamp").agg(
        F.min("user_name").alias("user_name")
    )


def name_versions(observations: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of user names. The current version has a null `valid_to`.

    Observations from multiple loads may duplicate a poll, in which case the minimum name is used.
    """
    user_window = Window.partitionBy("user_id").orderBy("timestamp", "user_name")

    def filter_changed(df: DataFrame, column: str) -> DataFrame:
        is_unchanged = col(column).eqNullSafe(lag(column).over(user_window))
        return df.withColumn("changed", ~is_unchanged).where("changed")

    return filter_changed(
        filter_changed(observations, "timestamp"), "user_name"
    ).select(
        "user_id",
        row_number().over(user_window).alias("version"),
        "user_name",
        col("timestamp").alias("valid_from"),
        lead("timestamp").over(user_window).alias("valid_to"),
    )


def identity_groups(clean_df: DataFrame) -> DataFrame:
    """Group accounts transitively connected by shared logins, keyed by their minimum user id.

    Each account is linked only to the minimum user id with the same login, so a login with n
    accounts yields n - 1 edges between them. Connected components runs only on linked accounts.
    """
    valid_rows = clean_df.where(col("user_id").isNotNull())
    accounts = checkpointed(valid_rows.select("user_id", "user_login").distinct())
    logins = accounts.where(is_non_empty("user_login"))
    shared_logins = (
        logins.groupBy("user_login")
        .agg(F.min("user_id").alias("target"), count("*").alias("holders"))
        .where(col("holders") > 1)
    )
    edges = logins.join(shared_logins, "user_login").select(
        col("user_id").alias("source"), "target"
    )
    components = connected_components(edges).toDF("user_id", "group_id")
    group_sizes = components.groupBy("group_id").agg(count("*").alias("group_size"))
    all_users = accounts.select("user_id").distinct()
    return all_users.join(
        components.join(group_sizes, "group_id"), "user_id", "left"
    ).select(
        "user_id",
        coalesce("group_id", "user_id").alias("group_id"),
        coalesce("group_size", lit(1)).alias("group_size"),
    )
