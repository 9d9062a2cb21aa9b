"""Dashboard queries over a refreshed warehouse."""

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from viewtide.operators import leaderboards, series, totals
from viewtide.operators.leaderboards import GAMES, STREAMERS
from viewtide.operators.ordering import build_timeline
from viewtide.periods import Period, as_utc
from viewtide.sources import tables
from viewtide.sources.warehouse import Table, Warehouse

Timescale = str | Period


class Dashboard:
    """Serving layer with one method per panel, each returning a small DataFrame to collect.

    Only the viewer time series scans snapshots; other panels read materialized views. A timescale
    must be 'Hour', 'Day' or 'Week', or ValueError is raised. If `as_of` is omitted, the series
    covers the trailing week at the time of each call.
    """

    def __init__(self, warehouse: Warehouse, as_of: datetime | None = None) -> None:
        self._warehouse = warehouse
        self._as_of = as_of

    @staticmethod
    def page_views(timescale: Timescale = "Hour") -> list[Table]:
        """Return the materialized views required by the home page for a timescale."""
        period = Period.parse(timescale)
        view_groups = (tables.TOP_GAMES, tables.TOP_STREAMERS, tables.PERIOD_METRICS)
        return [tables.LATEST_METRICS, *(group[period] for group in view_groups)]

    def latest_metrics(self) -> DataFrame:
        """Return viewer, live stream and game counts for the latest poll."""
        return self._warehouse.read(tables.LATEST_METRICS)

    def headline_cards(self) -> DataFrame:
        """Return the three headline cards."""
        return totals.headline_cards(self.latest_metrics())

    def period_metrics(self, timescale: Timescale = "Hour") -> DataFrame:
        """Return platform-wide totals and hours watched."""
        return self._view(tables.PERIOD_METRICS, timescale)

    def viewer_series(self, streamer: str | None = None) -> DataFrame:
        """Return viewers per poll for the trailing week, overall or for one streamer."""
        silver_df = self._warehouse.read(tables.SILVER)
        return series.viewer_series(silver_df, as_utc(self._as_of), streamer)

    def top_games(self, timescale: Timescale = "Hour") -> DataFrame:
        """Return the 100 most watched games."""
        return leaderboards.get_top_entries(
            self._view(tables.TOP_GAMES, timescale), GAMES
        )

    def top_streamers(self, timescale: Timescale = "Hour") -> DataFrame:
        """Return the 1000 most watched streamers."""
        return leaderboards.get_top_entries(
            self._view(tables.TOP_STREAMERS, timescale), STREAMERS
        )

    def game_grid(self, timescale: Timescale = "Hour") -> DataFrame:
        """Return `top_games` with the grid's display column names."""
        return leaderboards.format_grid(self.top_games(timescale), GAMES)

    def streamer_grid(self, timescale: Timescale = "Hour") -> DataFrame:
        """Return `top_streamers` with the grid's display column names."""
        return leaderboards.format_grid(self.top_streamers(timescale), STREAMERS)

    def game_share(self, timescale: Timescale = "Hour") -> DataFrame:
        """Break down hours watched into the top eight games and the remainder."""
        leaderboard_df = self._view(tables.TOP_GAMES, timescale)
        return leaderboards.share_of_hours(
            leaderboard_df, self.period_metrics(timescale), GAMES
        )

    def streamer_share(self, timescale: Timescale = "Hour") -> DataFrame:
        """Break down hours watched into the top eight streamers and the remainder."""
        streamers_df = self._view(tables.TOP_STREAMERS, timescale)
        return leaderboards.share_of_hours(
            streamers_df, self.period_metrics(timescale), STREAMERS
        )

    def search_streamers(self, term: str | None = None) -> DataFrame:
        """Return the week's top streamers whose names start with `term`, in rank order."""
        return leaderboards.search_streamers(
            self._view(tables.TOP_STREAMERS, Period.WEEK), term
        )

    def opening_page(self, timescale: Timescale = "Hour") -> DataFrame:
        """Union all six panels into rows of `panel`, `position`, `name` and `value`."""
        period = Period.parse(timescale)
        panels = {
            "cards": (self.headline_cards(), "title", "value"),
            "series": (
                build_timeline(self.viewer_series(), "timestamp"),
                "label",
                "total_viewers",
            ),
            "games": (self.top_games(period), "game_name", "hours_watched"),
            "streamers": (self.top_streamers(period), "user_name", "hours_watched"),
            "game_share": (self.game_share(period), "name", "value"),
            "streamer_share": (self.streamer_share(period), "name", "value"),
        }
        panel_dfs = (
            df.select(
                lit(panel).alias("panel"),
                col("position").cast("int"),
                col(name_column).alias("name"),
                col(value_column).alias("value"),
            )
            for panel, (df, name_column, value_column) in panels.items()
        )
        return reduce(DataFrame.unionByName, panel_dfs)

    def _view(
        self, views_by_period: dict[Period, Table], timescale: Timescale
    ) -> DataFrame:
        return self._warehouse.read(views_by_period[Period.parse(timescale)])
