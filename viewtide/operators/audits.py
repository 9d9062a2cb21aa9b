"""Audits that reconcile the poller and the refresh schedule with the landed data."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    desc,
    explode,
    inline,
    lag,
    lit,
    sequence,
    struct,
    when,
)

from viewtide.functions.instants import (
    elapsed_time,
    floor_timestamp,
    shift_timestamp,
    utc_date,
)
from viewtide.functions.iso8601 import is_valid_timestamp
from viewtide.functions.measures import (
    POLL_INTERVAL,
    hours_watched,
    safe_ratio,
    sum_or_zero,
)
from viewtide.functions.text import is_non_empty
from viewtide.operators.cleaning import ingest_cutoff
from viewtide.operators.ordering import build_timeline, top_rows
from viewtide.periods import Period
from viewtide.sources.storage import broadcast_if_small, checkpointed

LATE_THRESHOLD = timedelta(minutes=15)
WAIT_MINUTES = (15, 60, 6 * 60, 24 * 60, 7 * 24 * 60)

_DAY = timedelta(days=1)
_MICROSECOND = timedelta(microseconds=1)


def poll_coverage(landed: DataFrame, poll_log: DataFrame) -> DataFrame:
    """Return the status of every poll slot from the first logged run to the last.

    `status` is the first match among 'not_run', 'failed' (no run succeeded), 'no_rows', 'doubled'
    (multiple runs succeeded), 'late' (a row took longer than `LATE_THRESHOLD` to land) and 'ok'.
    """
    run_counts = poll_log.groupBy(
        floor_timestamp("poll_ts", POLL_INTERVAL).alias("slot")
    ).agg(
        count("*").alias("runs"), count_if(col("status_code") == 200).alias("good_runs")
    )
    row_counts = landed.groupBy(
        floor_timestamp("timestamp", POLL_INTERVAL).alias("slot")
    ).agg(
        count("*").alias("row_count"),
        count_if(col("landed_at") > shift_timestamp("timestamp", LATE_THRESHOLD)).alias(
            "late_rows"
        ),
    )
    status = (
        when(col("runs") == 0, "not_run")
        .when(col("good_runs") == 0, "failed")
        .when(col("row_count") == 0, "no_rows")
        .when(col("good_runs") > 1, "doubled")
        .when(col("late_rows") > 0, "late")
        .otherwise("ok")
    )
    slots = (
        _generate_poll_slots(poll_log)
        .join(run_counts, "slot", "left")
        .join(row_counts, "slot", "left")
    )
    return slots.fillna(0).withColumn("status", status)


def landing_delays(
    clean_df: DataFrame, wait_minutes: Sequence[int] = WAIT_MINUTES
) -> DataFrame:
    """For each wait time, report the rows and hours watched not yet landed that long after polling.

    This is the data that a refresh interval, ingest cutoff or watermark of that length would miss.
    """
    delays = clean_df.withColumn(
        "delay", elapsed_time("timestamp", "landed_at", timedelta(minutes=1))
    )

    def build_wait_metrics(wait: int) -> Column:
        is_missing = col("delay") > wait
        viewers = sum_or_zero(when(is_missing, col("viewer_count")))
        return struct(
            lit(wait).alias("wait_minutes"),
            count_if(is_missing).alias("missing_rows"),
            safe_ratio(count_if(is_missing), count("*")).alias("missing_share"),
            hours_watched(viewers).alias("missing_hours"),
        )

    metrics = delays.agg(array(*map(build_wait_metrics, wait_minutes)).alias("waits"))
    return metrics.select(inline("waits"))


def audit_refresh_row_counts(landed: DataFrame, refresh_runs: DataFrame) -> DataFrame:
    """Count the new rows in each successful refresh, and how many reached each layer.

    A row is assigned to the first successful run at or after its landing time. `revised_polls`
    counts the polls that received silver rows from both this run and an earlier one.
    """
    runs = _successful_runs(refresh_runs)
    assigned_df = _with_next_runs(landed, runs, run_no=col("landed_at"))
    poll_counts = assigned_df.groupBy("run_no", "timestamp").agg(
        count("*").alias("rows"),
        count(when(is_valid_timestamp("started_at"), 1)).alias("valid"),
    )
    is_ingested = col("timestamp") >= ingest_cutoff(col("run_at"))
    has_silver_rows = is_ingested & (col("valid") > 0)
    first_silver_run = F.min(when(has_silver_rows, col("run_no"))).over(
        Window.partitionBy("timestamp")
    )
    run_stats = (
        runs.join(poll_counts, "run_no", "left")
        .withColumn("revises", has_silver_rows & (col("run_no") > first_silver_run))
        .groupBy("run_id", "run_at")
        .agg(
            sum_or_zero("rows").alias("new_rows"),
            sum_or_zero(when(is_ingested, col("rows"))).alias("bronze_rows"),
            sum_or_zero(when(is_ingested, col("valid"))).alias("silver_rows"),
            count_if("revises").alias("revised_polls"),
        )
    )
    timeline = build_timeline(
        run_stats, "run_at", "run_id", running={"silver_total": "silver_rows"}
    )
    return timeline.select(*run_stats.columns, "silver_total")


def leaderboard_history(
    clean_df: DataFrame, refresh_runs: DataFrame, limit: int = 100
) -> DataFrame:
    """Rebuild the weekly game leaderboard as of each successful refresh.

    A row contributes to a contiguous range of runs: from the first after it landed to the last whose
    trailing week includes it. Rows are pre-aggregated by range and game before exploding per run.
    """
    runs = _successful_runs(refresh_runs)
    run_ranges = _with_next_runs(
        clean_df.where(is_non_empty("game_id")),
        runs,
        first_run=col("landed_at"),
        expiry_run=shift_timestamp("timestamp", Period.WEEK.value + _MICROSECOND),
    )
    game_hours = (
        run_ranges.where(col("first_run") < col("expiry_run"))
        .groupBy("first_run", "expiry_run", "game_id")
        .agg(F.sum("viewer_count").alias("viewers"))
        .withColumn("run_no", explode(sequence("first_run", col("expiry_run") - 1)))
        .groupBy("run_no", "game_id")
        .agg(hours_watched(sum_or_zero("viewers")).alias("hours_watched"))
    )
    leaderboards = top_rows(
        game_hours, limit, [desc("hours_watched"), "game_id"], per=["run_no"]
    )
    game_window = Window.partitionBy("game_id").orderBy("run_no")
    in_previous_run = lag("run_no").over(game_window) == col("run_no") - 1
    previous_position = when(in_previous_run, lag("position").over(game_window))
    return (
        leaderboards.withColumn("previous_position", previous_position)
        .join(runs, "run_no")
        .select("run_id", "position", "game_id", "hours_watched", "previous_position")
    )


def _generate_poll_slots(poll_log: DataFrame) -> DataFrame:
    """Generate every slot from the first logged run to the last, exploding by day, then by slot."""
    bounds = poll_log.agg(
        floor_timestamp(F.min("poll_ts"), POLL_INTERVAL).alias("first"),
        F.max("poll_ts").alias("last"),
    )
    day_offsets = sequence(lit(0), datediff(utc_date("last"), utc_date("first")))
    slot_offsets = sequence(lit(0), lit(_DAY // POLL_INTERVAL - 1))
    slot = shift_timestamp(
        shift_timestamp("first", _DAY, col("day")), POLL_INTERVAL, col("step")
    )
    slots = bounds.withColumn("day", explode(day_offsets)).withColumn(
        "step", explode(slot_offsets)
    )
    return slots.where(slot <= col("last")).select(slot.alias("slot"))


def _successful_runs(refresh_runs: DataFrame) -> DataFrame:
    """Return the successful runs, numbered from 1, each with the previous run's timestamp."""
    runs = build_timeline(
        refresh_runs.where("succeeded").select("run_id", "run_at"), "run_at", "run_id"
    )
    numbered_runs = runs.select(
        "run_id",
        "run_at",
        col("position").alias("run_no"),
        col("previous.run_at").alias("previous_at"),
    )
    return checkpointed(numbered_runs)


def _with_next_runs(df: DataFrame, runs: DataFrame, **timestamps: Column) -> DataFrame:
    """Add a column for each named timestamp with the number of the first run at or after it.

    Timestamps after the last run get the next run number. Each interval between two runs is
    exploded into one row per date it overlaps, which turns this as-of join into an equi-join.
    """
    dates = sequence(utc_date(coalesce("previous_at", "run_at")), utc_date("run_at"))
    intervals = broadcast_if_small(
        runs.select("run_no", "previous_at", "run_at", explode(dates))
    )
    last_run = runs.select(F.max(struct("run_no", "run_at"))).scalar()
    for name, timestamp in timestamps.items():
        in_interval = (
            (utc_date(timestamp) == col("_date"))
            & (timestamp <= col("_until"))
            & (col("_after").isNull() | (timestamp > col("_after")))
        )
        fallback_run_no = when(
            timestamp > last_run["run_at"], last_run["run_no"] + 1
        ).otherwise(1)
        joined = df.join(
            intervals.toDF("_run_no", "_after", "_until", "_date"), in_interval, "left"
        )
        df = joined.select(
            *df.columns, coalesce("_run_no", fallback_run_no).alias(name)
        )
    return df
