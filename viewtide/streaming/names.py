"""Incrementally maintain an SCD Type 2 history of streamer names."""

from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, last, lit

from viewtide.functions.instants import utc_date
from viewtide.operators.cleaning import with_poll_date
from viewtide.operators.streamers import name_sightings, name_versions
from viewtide.sources.storage import broadcast_if_small
from viewtide.sources.warehouse import POLL_DATE, Table, Warehouse
from viewtide.streaming import sinks
from viewtide.streaming.changes import ChangeTable

NAME_SIGHTINGS = Table(
    "name_sightings",
    {"user_id": "string", "timestamp": "timestamp", "user_name": "string"},
    {**POLL_DATE, "load_no": "bigint"},
)
# Each load writes the full name history of only those streamers whose history it changes.
NAME_CHANGES = Table(
    "name_changes",
    {
        "user_id": "string",
        "version": "int",
        "user_name": "string",
        "valid_from": "timestamp",
        "valid_to": "timestamp",
        "load_no": "bigint",
    },
)


def update_name_history(warehouse: Warehouse, silver: DataFrame) -> None:
    """Merge available rows from the silver stream, treating each micro-batch as a load."""
    names_df = silver.select(*NAME_SIGHTINGS.columns)
    sinks.for_each_batch(
        names_df, warehouse, NAME_CHANGES, partial(merge_names, warehouse)
    )


def read_name_history(warehouse: Warehouse) -> DataFrame:
    """Return each streamer's name versions and their validity periods."""
    return _HISTORY.read(warehouse).drop("load_no")


def merge_names(warehouse: Warehouse, silver: DataFrame, load_no: int) -> None:
    """Idempotently merge a load of silver rows into the name history.

    Load numbers must increase, and a failed load must be retried before the next one. A new load
    numbered below the latest raises ValueError.

    A late-arriving row can split a validity period, and the periods alone do not show when the
    old name resumes, so individual observations are stored too. They are reprocessed only for
    streamers whose history conflicts with the load, starting from the first mismatch.
    """
    if not _HISTORY.is_due(warehouse, load_no):
        return
    load_no_col = lit(load_no).cast("bigint")
    incoming_df = with_poll_date(name_sightings(silver)).withColumn(
        "load_no", load_no_col
    )
    warehouse.replace_partitions(NAME_SIGHTINGS, incoming_df)

    observations_df = warehouse.read(NAME_SIGHTINGS)
    periods = read_name_history(warehouse)
    mismatches_df = _find_first_name_mismatches(
        observations_df.where(col("load_no") == load_no), periods
    )
    first_date = lit(mismatches_df.select(utc_date(F.min("since"))).first()[0])
    recent_df = observations_df.where(col("poll_date") >= first_date).join(
        mismatches_df, "user_id"
    )
    period_starts_df = periods.withColumnRenamed("valid_from", "timestamp").join(
        mismatches_df, "user_id"
    )
    is_before_mismatch = col("timestamp") < col("since")
    unchanged_df = period_starts_df.where(is_before_mismatch).select(
        *NAME_SIGHTINGS.columns
    )
    updated_df = name_versions(
        unchanged_df.union(
            recent_df.where(~is_before_mismatch).select(*unchanged_df.columns)
        )
    )
    _HISTORY.append(warehouse, updated_df.withColumn("load_no", load_no_col), load_no)


def _find_first_name_mismatches(
    observations_df: DataFrame, periods: DataFrame
) -> DataFrame:
    """Return the first timestamp (`since`) each streamer's name differs from the stored name."""
    period_starts_df = periods.select(
        "user_id",
        col("valid_from").alias("timestamp"),
        col("user_name").alias("stored_name"),
    )
    events_df = period_starts_df.unionByName(observations_df, allowMissingColumns=True)
    user_window = Window.partitionBy("user_id").orderBy(
        "timestamp", asc_nulls_last("stored_name")
    )
    forward_filled_df = events_df.withColumn(
        "expected", last("stored_name", ignorenulls=True).over(user_window)
    )
    is_mismatch = col("user_name").isNotNull() & ~col("user_name").eqNullSafe(
        col("expected")
    )
    mismatches_df = (
        forward_filled_df.where(is_mismatch)
        .groupBy("user_id")
        .agg(F.min("timestamp").alias("since"))
    )
    return broadcast_if_small(mismatches_df)


def _filter_latest_load(periods: DataFrame) -> DataFrame:
    latest_load_no = F.max("load_no").over(Window.partitionBy("user_id"))
    return (
        periods.withColumn("newest", latest_load_no)
        .where("load_no = newest")
        .drop("newest")
    )


_HISTORY = ChangeTable(NAME_CHANGES, _filter_latest_load)
