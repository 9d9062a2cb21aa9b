"""Ingestion queries that parse stored API pages and land them as snapshots."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from viewtide import schemas
from viewtide.operators import cleaning, pages
from viewtide.periods import as_utc
from viewtide.plans.land import land_missing_polls, land_polls
from viewtide.queries.inputs import SNAPSHOTS
from viewtide.sources.datasets import read_table, stream_table
from viewtide.sources.files import read_files
from viewtide.sources.landing import LandingFolder, landing_key
from viewtide.sources.warehouse import Warehouse
from viewtide.streaming.assembly import POLL_STATES, assemble_polls
from viewtide.streaming.compaction import HISTORY, compact_landing

STOPPED_AT = datetime(2024, 3, 10, 8, tzinfo=UTC)


def flatten_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten stored API pages into records with lineage columns."""
    records_df = pages.flatten_pages(_read_distinct_pages(spark, data_dir))
    return records_df.drop("user_login", "type", "language", "tag_ids", "other_fields")


def complete_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Follow each poll's cursor chain to identify which pages belong to its snapshot."""
    return pages.classify_pages(read_table(spark, data_dir, "api_pages"))


def schema_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report when each combination of record field and JSON type was first and last seen."""
    return pages.profile_fields(_read_distinct_pages(spark, data_dir))


def land_poll_snapshots(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write each complete poll as gzip Parquet in date directories, and return the landed rows."""
    landing_dir = Warehouse(spark, out_dir).landing_dir
    land_missing_polls(
        read_table(spark, data_dir, "api_pages"), LandingFolder(landing_dir)
    )
    landed_df = read_files(spark, landing_dir, schemas.SNAPSHOT)
    columns = landed_df.drop("timestamp", "tags", "landed_at").columns
    return landed_df.select(
        landing_key("timestamp").alias("landing_key"), "timestamp", *columns
    )


def land_polls_resume(
    spark: SparkSession,
    data_dir: str,
    stopped_at: datetime = STOPPED_AT,
    out_dir: str | None = None,
) -> DataFrame:
    """Land polls before `stopped_at`, resume with the rest, and return the second run's report."""
    landing_dir = Warehouse(spark, out_dir).landing_dir
    pages_df = read_table(spark, data_dir, "api_pages")
    first_run_df = pages_df.where(col("poll_ts") < as_utc(stopped_at))
    land_missing_polls(first_run_df, LandingFolder(landing_dir))
    return land_polls(pages_df, landing_dir)


def stream_poll_assembly(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Assemble polls from a stream of pages and report each as complete, failed or pending."""
    warehouse = Warehouse(spark, out_dir)
    page_stream = stream_table(spark, data_dir, "api_pages")
    assemble_polls(warehouse, page_stream, LandingFolder(warehouse.landing_dir))
    return warehouse.read(POLL_STATES).drop("poll_date")


def union_snapshot_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union landed rows from the current and archived schemas by column name."""
    current_df = read_table(spark, data_dir, SNAPSHOTS)
    archived_df = read_table(spark, data_dir, "archived_snapshots")
    combined_df = cleaning.union_batches(
        {"current": current_df, "archived": archived_df}
    )
    trailing_columns = ["is_mature", "timestamp", "landed_at"]
    return combined_df.select(
        *combined_df.drop(*trailing_columns).columns, *trailing_columns
    )


def preserve_api_values(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Land and compact all complete polls, then list values that do not fit the declared schema."""
    warehouse = Warehouse(spark, out_dir)
    landing = LandingFolder(warehouse.landing_dir)
    land_missing_polls(read_table(spark, data_dir, "api_pages"), landing)
    compact_landing(warehouse, landing.path)
    return pages.find_undeclared_values(warehouse.read(HISTORY))


def _read_distinct_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "api_pages").dropDuplicates(pages.PAGE_KEY)
