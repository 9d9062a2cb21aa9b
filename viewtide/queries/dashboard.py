"""Queries for the dashboard panels."""

from collections.abc import Callable
from datetime import datetime
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from viewtide import schemas
from viewtide.operators import leaderboards, series, totals
from viewtide.periods import Period
from viewtide.plans.backfill import backfill
from viewtide.plans.dashboard import Dashboard, Timescale
from viewtide.plans.views import refresh_views, store_views
from viewtide.queries.inputs import AS_OF, SNAPSHOTS, read_latest, read_recent
from viewtide.session import run_concurrently
from viewtide.sources import tables
from viewtide.sources.datasets import read_table
from viewtide.sources.warehouse import Table, Warehouse


def dashboard_load(
    spark: SparkSession,
    data_dir: str,
    timescale: Timescale = "Hour",
    as_of: datetime = AS_OF,
    out_dir: str | None = None,
) -> DataFrame:
    """Materialize silver, gold and the views, then return all six home page panels."""
    views = Dashboard.page_views(timescale)
    warehouse = Warehouse(spark, out_dir)
    backfill(warehouse, read_table(spark, data_dir, SNAPSHOTS))
    refresh_views(warehouse, as_of, views)
    return Dashboard(warehouse, as_of).opening_page(timescale)


def headline_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three headline cards, with the current totals as display text."""
    latest_df = totals.platform_totals(
        totals.game_metrics(read_latest(spark, data_dir))
    )
    return totals.headline_cards(latest_df).select("title", "content")


def latest_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the currently live streams: all valid rows from the latest poll."""
    return read_latest(spark, data_dir).select(*schemas.SILVER)


def viewer_series(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return total viewers per poll for the trailing week."""
    return series.viewer_series(read_recent(spark, data_dir, as_of), as_of)


def viewer_series_streamer(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return viewers per poll over the trailing week for that week's most watched streamer."""
    return series.top_streamer_series(read_recent(spark, data_dir, as_of), as_of)


def requested_streamer_series(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the trailing week's viewer time series for each requested streamer name."""
    terms_df = series.requested_terms(
        read_table(spark, data_dir, "dashboard_requests"), "series"
    )
    return series.series_for_terms(read_recent(spark, data_dir, as_of), terms_df, as_of)


def search_streamers(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Match each requested search prefix against the week's 1000 most watched streamers."""
    terms_df = series.requested_terms(
        read_table(spark, data_dir, "dashboard_requests"), "search"
    )
    week_df = read_recent(spark, data_dir, as_of)
    return leaderboards.search_for_terms(
        leaderboards.streamer_totals(week_df), terms_df
    )


def game_leaders(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    out_dir: str | None = None,
) -> DataFrame:
    """Return the 100 most watched games per period from the materialized leaderboards."""
    dashboard = _build_dashboard(
        tables.TOP_GAMES, Warehouse(spark, out_dir), data_dir, as_of
    )
    return _union_period_grids(dashboard.top_games, leaderboards.GAMES)


def streamer_leaders(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    out_dir: str | None = None,
) -> DataFrame:
    """Return the 1000 most watched streamers per period from the materialized leaderboards."""
    dashboard = _build_dashboard(
        tables.TOP_STREAMERS, Warehouse(spark, out_dir), data_dir, as_of
    )
    return _union_period_grids(dashboard.top_streamers, leaderboards.STREAMERS)


def game_share(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Break down each period's hours watched into the top eight games and the remainder."""
    week_df = read_recent(spark, data_dir, as_of)
    return leaderboards.shares_by_period(week_df, leaderboards.GAMES, as_of)


def streamer_share(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Break down each period's hours watched into the top eight streamers and the remainder."""
    week_df = read_recent(spark, data_dir, as_of)
    return leaderboards.shares_by_period(week_df, leaderboards.STREAMERS, as_of)


def _build_dashboard(
    views_by_period: dict[Period, Table],
    warehouse: Warehouse,
    data_dir: str,
    as_of: datetime,
) -> Dashboard:
    def write_leaderboard(period: Period) -> None:
        snapshots_df = read_recent(warehouse.spark, data_dir, as_of, period)
        store_views(warehouse, [views_by_period[period]], snapshots_df, as_of)

    run_concurrently(
        warehouse.spark, (partial(write_leaderboard, period) for period in Period)
    )
    return Dashboard(warehouse)


def _union_period_grids(
    get_leaderboard: Callable[[Period], DataFrame], spec: leaderboards.LeaderboardSpec
) -> DataFrame:
    columns = ["position", spec.id_column, *spec.headings]
    grid_dfs = (
        get_leaderboard(p).select(lit(p.label).alias("period"), *columns)
        for p in Period
    )
    return reduce(DataFrame.unionByName, grid_dfs)
