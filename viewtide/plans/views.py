"""Materialized views: leaderboards and totals precomputed for repeated reads."""

from collections.abc import Callable, Iterable, Mapping
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from viewtide.functions.measures import POLL_MINUTES
from viewtide.operators import leaderboards, totals
from viewtide.periods import Period
from viewtide.session import run_concurrently
from viewtide.sources import tables
from viewtide.sources.storage import checkpointed
from viewtide.sources.warehouse import Table, Warehouse


def refresh_views(
    warehouse: Warehouse,
    as_of: datetime,
    views: Iterable[Table] = tables.VIEWS,
    poll_minutes: int = POLL_MINUTES,
) -> None:
    """Rebuild views from warehouse tables. Windows advance with `as_of`, even without new rows."""
    views = list(views)
    silver = warehouse.read(tables.SILVER)
    names = (
        warehouse.read(tables.SEEN_NAMES)
        if warehouse.has_data(tables.SEEN_NAMES)
        else silver
    )
    newest_gold = (
        warehouse.read_last_date(tables.GOLD)
        if tables.LATEST_METRICS in views
        else None
    )
    store_views(
        warehouse,
        views,
        silver,
        as_of,
        gold=warehouse.read(tables.GOLD),
        newest_gold=newest_gold,
        names=names,
        poll_minutes=poll_minutes,
    )


def store_views(
    warehouse: Warehouse,
    views: Iterable[Table],
    silver: DataFrame,
    as_of: datetime,
    *,
    gold: DataFrame | None = None,
    newest_gold: DataFrame | None = None,
    names: DataFrame | None = None,
    poll_minutes: int = POLL_MINUTES,
) -> None:
    """Compute and overwrite views concurrently, using the same `as_of` time for all of them.

    `gold` and `names` are aggregates of `silver`, and `newest_gold` is a subset of gold containing
    its latest poll. Passing them avoids scanning history. A view requested for all three periods
    is computed once and then written to three tables.
    """
    gold = totals.game_metrics(silver) if gold is None else gold
    newest_gold = gold if newest_gold is None else newest_gold
    names = silver if names is None else names
    definitions = {
        tables.LATEST_METRICS: partial(totals.latest_metrics, newest_gold),
        tables.UNIQUE_STREAMERS: partial(totals.unique_streamers, names),
    }
    for period in Period:
        period_args = (period, as_of, poll_minutes)
        definitions |= {
            tables.TOP_GAMES[period]: partial(
                leaderboards.top_games, gold, *period_args
            ),
            tables.TOP_STREAMERS[period]: partial(
                leaderboards.top_streamers, silver, *period_args
            ),
            tables.PERIOD_METRICS[period]: partial(
                totals.period_metrics, gold, *period_args
            ),
        }

    def write_view(view: Table) -> None:
        warehouse.replace(view, definitions[view]())

    def write_view_group(
        group: Mapping[Period, Table], compute: Callable[[], DataFrame]
    ) -> None:
        df = compute()
        writes = (
            (view, df.where(col("period") == p.label)) for p, view in group.items()
        )
        run_concurrently(
            warehouse.spark, (partial(warehouse.replace, *args) for args in writes)
        )

    # Ranking already materializes the leaderboard rows, so only the totals need a checkpoint here.
    group_args = (None, as_of, poll_minutes)
    view_groups = [
        (tables.TOP_GAMES, partial(leaderboards.top_games, gold, *group_args)),
        (
            tables.TOP_STREAMERS,
            partial(leaderboards.top_streamers, silver, *group_args),
        ),
        (
            tables.PERIOD_METRICS,
            lambda: checkpointed(totals.period_metrics(gold, *group_args)),
        ),
    ]
    jobs, remaining_views = [], list(views)
    for group, compute in view_groups:
        if all(view in remaining_views for view in group.values()):
            jobs.append(partial(write_view_group, group, compute))
            remaining_views = [
                view for view in remaining_views if view not in group.values()
            ]
    run_concurrently(
        warehouse.spark, jobs + [partial(write_view, v) for v in remaining_views]
    )
