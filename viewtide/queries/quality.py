"""Data quality checks and audits of poller and refresh runs."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from viewtide.operators import audits, cleaning, corrections, drift
from viewtide.plans.quarantine import QUARANTINE, validate_snapshots
from viewtide.queries.ingest import union_snapshot_batches
from viewtide.queries.inputs import AS_OF, SNAPSHOTS, read_clean
from viewtide.sources.datasets import read_table
from viewtide.sources.warehouse import Warehouse


def expectation_counts(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Count the bronze rows that pass and fail each expectation, by date."""
    bronze_df = cleaning.to_bronze(read_table(spark, data_dir, SNAPSHOTS), as_of)
    return cleaning.expectation_counts(bronze_df)


def quarantine_bad_snapshots(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Validate landed rows against the strict rules and return quarantined rows with reasons."""
    warehouse = Warehouse(spark, out_dir)
    validate_snapshots(warehouse, read_table(spark, data_dir, SNAPSHOTS))
    return warehouse.read(QUARANTINE).select(
        "stream_id",
        "user_id",
        "viewer_count",
        "started_at",
        "timestamp",
        "landed_at",
        "reasons",
    )


def dedupe_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep one row per stream and poll, removing duplicates from pagination and resent files."""
    return cleaning.dedupe_snapshots(read_clean(spark, data_dir))


def poll_coverage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the poll log with landed rows to find missed, failed, duplicate and late polls."""
    landed_df = read_table(spark, data_dir, SNAPSHOTS)
    return audits.poll_coverage(landed_df, read_table(spark, data_dir, "poll_log"))


def landing_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much data has yet to land 15 minutes, an hour, a day and a week after a poll."""
    return audits.landing_delays(read_clean(spark, data_dir))


def refresh_intake_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit how much data each refresh ingested, discarded as too old, dropped and revised."""
    landed_df = read_table(spark, data_dir, SNAPSHOTS)
    return audits.audit_refresh_row_counts(
        landed_df, read_table(spark, data_dir, "refresh_runs")
    )


def corrected_game_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the error in each game's hours from duplicate rows and missed or duplicate polls."""
    return corrections.corrected_game_hours(read_clean(spark, data_dir))


def snapshot_value_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the landed columns by day and measure drift in their values."""
    return drift.value_drift(union_snapshot_batches(spark, data_dir))
