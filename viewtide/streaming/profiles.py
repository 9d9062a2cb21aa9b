"""One current profile per streamer, with lifetime totals aggregated across name changes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, min_by, struct, unix_micros, when

from viewtide.functions.measures import hours_watched
from viewtide.sources.warehouse import Table, Warehouse
from viewtide.streaming import sinks
from viewtide.streaming.changes import ChangeTable

PROFILE_CHANGES = Table(
    "profile_changes",
    {
        "user_id": "string",
        "user_name": "string",
        "named_at": "timestamp",
        "first_seen": "timestamp",
        "last_seen": "timestamp",
        "observations": "bigint",
        "max_viewers": "bigint",
        "viewer_sum": "bigint",
    },
)


def update_profiles(warehouse: Warehouse, silver: DataFrame) -> None:
    """Upsert streamer profiles from the silver stream.

    Each batch writes one row per streamer it contains. A profile tracks when its name was last
    observed, so a late-arriving row cannot overwrite a newer name.
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        _PROFILES.append(warehouse, _build_profiles(batch), batch_id)

    valid_df = silver.where(col("user_id").isNotNull())
    input_df = valid_df.select("user_id", "user_name", "timestamp", "viewer_count")
    sinks.for_each_batch(input_df, warehouse, PROFILE_CHANGES, write_batch)


def read_profiles(warehouse: Warehouse) -> DataFrame:
    """Return the current profile for each streamer."""
    profiles = _PROFILES.read(warehouse)
    hours = hours_watched(col("viewer_sum"))
    return profiles.withColumn("hours_watched", hours).drop("named_at", "viewer_sum")


def _build_profiles(batch: DataFrame) -> DataFrame:
    stats_by_name = batch.groupBy("user_id", "user_name").agg(
        when(col("user_name").isNotNull(), F.max("timestamp")).alias("named_at"),
        F.min("timestamp").alias("first_seen"),
        F.max("timestamp").alias("last_seen"),
        count("*").alias("observations"),
        F.max("viewer_count").alias("max_viewers"),
        F.sum("viewer_count").alias("viewer_sum"),
    )
    return _merge_profiles(stats_by_name)


def _merge_profiles(profiles: DataFrame) -> DataFrame:
    name_sort_key = struct(isnull("user_name"), -unix_micros("named_at"), "user_name")
    return profiles.groupBy("user_id").agg(
        min_by("user_name", name_sort_key).alias("user_name"),
        F.max("named_at").alias("named_at"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
        F.sum("observations").alias("observations"),
        F.max("max_viewers").alias("max_viewers"),
        F.sum("viewer_sum").alias("viewer_sum"),
    )


_PROFILES = ChangeTable(PROFILE_CHANGES, _merge_profiles)
