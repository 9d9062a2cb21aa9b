"""Queries that load landed snapshots into bronze, silver, gold and the materialized views."""

from datetime import datetime, timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from viewtide import schemas
from viewtide.periods import Period, as_utc
from viewtide.plans.backfill import backfill
from viewtide.plans.dashboard import Dashboard
from viewtide.plans.land import land_missing_polls
from viewtide.plans.refresh import dataset_report, reconcile, refresh
from viewtide.queries.ingest import union_snapshot_batches
from viewtide.queries.inputs import AS_OF, SNAPSHOTS
from viewtide.sources import tables
from viewtide.sources.datasets import read_table, table_path
from viewtide.sources.landing import LandingFolder
from viewtide.sources.storage import checkpointed
from viewtide.sources.warehouse import Warehouse
from viewtide.streaming import layers

REFRESH_INTERVAL = timedelta(hours=6)


def bronze_ingest(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    out_dir: str | None = None,
) -> DataFrame:
    """Ingest new files into bronze, dropping rows too old on arrival, and return bronze."""
    warehouse = Warehouse(spark, out_dir)
    layers.refresh_bronze(warehouse, table_path(data_dir, SNAPSHOTS), as_of)
    return warehouse.read(tables.BRONZE).select(*schemas.BRONZE)


def silver_clean(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    out_dir: str | None = None,
) -> DataFrame:
    """Load new bronze rows that meet the expectations into silver, and return silver."""
    warehouse = Warehouse(spark, out_dir)
    layers.refresh_bronze(warehouse, table_path(data_dir, SNAPSHOTS), as_of)
    layers.refresh_silver(warehouse)
    return warehouse.read(tables.SILVER).select(*schemas.SILVER)


def gold_game_metrics(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    out_dir: str | None = None,
) -> DataFrame:
    """Refresh and return the streamer and viewer totals per poll and game."""
    warehouse = Warehouse(spark, out_dir)
    refresh(warehouse, table_path(data_dir, SNAPSHOTS), as_of, views=[])
    return warehouse.read(tables.GOLD).select(*schemas.GOLD)


def refresh_all_datasets(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    out_dir: str | None = None,
) -> DataFrame:
    """Refresh all three tables and eleven views, and return a summary of each."""
    warehouse = Warehouse(spark, out_dir)
    refresh(warehouse, table_path(data_dir, SNAPSHOTS), as_of)
    return dataset_report(warehouse)


def reconcile_layers(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    out_dir: str | None = None,
) -> DataFrame:
    """Refresh bronze, silver and gold, then check each date for lost or duplicated rows."""
    warehouse = Warehouse(spark, out_dir)
    refresh(warehouse, table_path(data_dir, SNAPSHOTS), as_of, views=[])
    return reconcile(warehouse)


def refresh_without_new_data(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    out_dir: str | None = None,
) -> DataFrame:
    """Return period totals from two consecutive refreshes with no new data between them."""
    warehouse = Warehouse(spark, out_dir)

    def refresh_and_read_totals(refresh_time: datetime) -> DataFrame:
        views = tables.PERIOD_METRICS
        refresh(
            warehouse,
            table_path(data_dir, SNAPSHOTS),
            refresh_time,
            views=views.values(),
        )
        period_dfs = (
            warehouse.read(view).select(lit(period.label).alias("period"), "*")
            for period, view in views.items()
        )
        totals_df = reduce(DataFrame.unionByName, period_dfs)
        return totals_df.select(lit(as_utc(refresh_time)).alias("as_of"), "*")

    first_run_df = checkpointed(refresh_and_read_totals(as_of))
    return first_run_df.unionByName(refresh_and_read_totals(as_of + REFRESH_INTERVAL))


def backfill_game_metrics(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Backfill silver and gold for all history from both schema versions, and return gold."""
    gold_df = backfill(
        Warehouse(spark, out_dir), union_snapshot_batches(spark, data_dir)
    )
    return gold_df.select(*schemas.GOLD)


def pages_to_top_games(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    out_dir: str | None = None,
) -> DataFrame:
    """Run the pipeline end to end: land API pages, refresh, and return the week's top 100 games."""
    warehouse = Warehouse(spark, out_dir)
    landing = LandingFolder(warehouse.landing_dir)
    land_missing_polls(read_table(spark, data_dir, "api_pages"), landing)
    refresh(warehouse, landing.path, as_of, views=[tables.TOP_GAMES[Period.WEEK]])
    top_games_df = Dashboard(warehouse).top_games(Period.WEEK)
    return top_games_df.select("position", "game_id", "game_name", "hours_watched")
