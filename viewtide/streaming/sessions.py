"""Sessionization of streamer activity, tolerating reconnects and a missed poll.

Sessions are stored as one row per broadcast, so broadcast counts stay exact when sessions merge.
Each batch retracts only the sessions it affects and inserts their replacements.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, lit

from viewtide.functions.instants import (
    floor_timestamp,
    to_microseconds,
    shift_timestamp,
    utc_date,
)
from viewtide.sources.storage import broadcast_if_small, checkpointed
from viewtide.sources.warehouse import Table, Warehouse
from viewtide.streaming import sinks
from viewtide.streaming.changes import ChangeTable

SESSION_GAP = timedelta(minutes=40)

_SPAN_COLUMNS = {
    "user_id": "string",
    "first_seen": "timestamp",
    "last_seen": "timestamp",
}
_BROADCAST_COLUMNS = {
    **_SPAN_COLUMNS,
    "stream_id": "string",
    "observations": "bigint",
    "peak_viewers": "bigint",
}

# `sign` is 1 for an insert and -1 for a retraction. File statistics on `end_date` let a batch
# skip files whose sessions ended long before it.
SESSION_CHANGES = Table(
    "session_changes", {**_BROADCAST_COLUMNS, "end_date": "date", "sign": "bigint"}
)

_SESSIONS = ChangeTable(
    SESSION_CHANGES, lambda df: sinks.make_sum_combiner("sign")(df).where("sign != 0")
)


def update_sessions(
    warehouse: Warehouse, silver: DataFrame, gap: timedelta = SESSION_GAP
) -> None:
    """Update sessions, grouping each user's consecutive polls that are at most `gap` apart."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        merge_sessions(warehouse, batch, batch_id, gap)

    valid_df = silver.where(col("user_id").isNotNull())
    input_df = valid_df.select("user_id", "stream_id", "timestamp", "viewer_count")
    sinks.for_each_batch(input_df, warehouse, SESSION_CHANGES, write_batch)


def read_sessions(warehouse: Warehouse) -> DataFrame:
    """Return all stored sessions, including open ones."""
    broadcasts = _SESSIONS.read(warehouse)
    return broadcasts.groupBy(*_SPAN_COLUMNS).agg(
        F.sum("observations").alias("observations"),
        count("stream_id").alias("broadcasts"),
        F.max("peak_viewers").alias("peak_viewers"),
    )


def merge_sessions(
    warehouse: Warehouse, batch: DataFrame, batch_id: int, gap: timedelta = SESSION_GAP
) -> None:
    """Apply one batch to the stored sessions, creating, extending or merging them as needed."""
    if not _SESSIONS.is_due(warehouse, batch_id):
        return
    new_spans = checkpointed(_compute_broadcast_spans(batch, gap))
    affected_sessions = new_spans.limit(0)
    if warehouse.has_data(SESSION_CHANGES):
        affected_sessions = checkpointed(
            _filter_sessions_within_gap(_SESSIONS.read(warehouse), new_spans, gap)
        )
    inserts = _sessionize_spans(new_spans.union(affected_sessions), gap).withColumn(
        "sign", lit(1)
    )
    changes = inserts.unionByName(affected_sessions.withColumn("sign", lit(-1)))
    dated_changes = changes.withColumn("end_date", utc_date("last_seen"))
    _SESSIONS.append(warehouse, _SESSIONS.combine(dated_changes), batch_id)


def _filter_sessions_within_gap(
    sessions: DataFrame, new_spans: DataFrame, gap: timedelta
) -> DataFrame:
    """Return sessions within `gap` of any daily time range covered by their user's new spans."""
    daily_ranges = broadcast_if_small(
        new_spans.groupBy(
            col("user_id").alias("streamer"), utc_date("last_seen").alias("day")
        ).agg(
            shift_timestamp(F.min("first_seen"), -gap).alias("since"),
            shift_timestamp(F.max("last_seen"), gap).alias("until"),
        )
    )
    start_date = lit(daily_ranges.select(utc_date(F.min("since"))).first()[0])
    overlap_condition = expr(
        "user_id = streamer AND last_seen >= since AND first_seen <= until"
    )
    recent_sessions = sessions.where(col("end_date") >= start_date)
    return recent_sessions.join(daily_ranges, overlap_condition, "left_semi").select(
        *_BROADCAST_COLUMNS
    )


def _compute_broadcast_spans(df: DataFrame, gap: timedelta) -> DataFrame:
    """Aggregate observations into contiguous time spans, usually one per broadcast."""
    session_window = F.session_window(
        "timestamp", f"{to_microseconds(gap)} microseconds"
    )
    spans = df.groupBy("user_id", "stream_id", session_window).agg(
        F.min("timestamp").alias("first_seen"),
        F.max("timestamp").alias("last_seen"),
        count("*").alias("observations"),
        F.max("viewer_count").alias("peak_viewers"),
    )
    return spans.select(*_BROADCAST_COLUMNS)


def _sessionize_spans(spans: DataFrame, gap: timedelta) -> DataFrame:
    """Extend spans to their session boundaries, returning one row per session and broadcast.

    Spans that start in the same time slot of length `gap` always share a session. Only the slots
    are sorted, so a user's window partition is bounded by the time range, not the broadcast count.
    """
    slotted = spans.withColumn("slot", floor_timestamp("first_seen", gap))
    user_window = Window.partitionBy("user_id").orderBy("slot")
    previous_max_end = F.max("last_seen").over(
        user_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    session_window = Window.partitionBy("user_id", "session_no")
    session_bounds = (
        slotted.groupBy("user_id", "slot")
        .agg(
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )
        .withColumn(
            "after_break", col("first_seen") > shift_timestamp(previous_max_end, gap)
        )
        .withColumn("session_no", count_if("after_break").over(user_window))
        .select(
            "user_id",
            "slot",
            F.min("first_seen").over(session_window).alias("first_seen"),
            F.max("last_seen").over(session_window).alias("last_seen"),
        )
    )
    return (
        slotted.drop("first_seen", "last_seen")
        .join(session_bounds, ["user_id", "slot"])
        .groupBy(*_SPAN_COLUMNS, "stream_id")
        .agg(
            F.sum("observations").alias("observations"),
            F.max("peak_viewers").alias("peak_viewers"),
        )
    )
