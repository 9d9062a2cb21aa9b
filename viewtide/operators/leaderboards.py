"""Game and streamer leaderboards, and the dashboard grids, shares and search built on them."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    count,
    desc,
    explode,
    lit,
    lower,
    substring,
)

from viewtide.functions.measures import POLL_MINUTES, hours_watched
from viewtide.operators.filters import explode_periods, filter_trailing_period
from viewtide.operators.ordering import top_rows, with_dense_ranks
from viewtide.periods import Period

SHARE_SLICES = 8

_SEARCH_KEY_LENGTH = 3


@dataclass(frozen=True)
class LeaderboardSpec:
    """A leaderboard's key columns, and the size and headings of its dashboard grid."""

    id_column: str
    name_column: str
    grid_size: int
    headings: Mapping[str, str]


GAMES = LeaderboardSpec(
    id_column="game_id",
    name_column="game_name",
    grid_size=100,
    headings={
        "game_name": "Name",
        "hours_watched": "Hours Watched",
        "max_viewer_count": "Highest # of Viewers",
        "max_streamers_count": "Highest # of Streamers",
    },
)
STREAMERS = LeaderboardSpec(
    id_column="user_id",
    name_column="user_name",
    grid_size=1000,
    headings={
        "user_name": "Name",
        "hours_watched": "Hours Watched",
        "max_viewers": "Highest # of Viewers",
    },
)


def top_games(
    gold: DataFrame,
    period: Period | None,
    as_of: datetime,
    poll_minutes: int = POLL_MINUTES,
) -> DataFrame:
    """Rank every game in a period by hours watched and by peak viewers in a single poll.

    Games are grouped by id and name, so a renamed game gets one row per name. If `period` is None,
    all three periods are computed in one scan and labelled in the `period` column.
    """
    period_df = (
        filter_trailing_period(gold, period, as_of)
        if period
        else explode_periods(gold, as_of)
    )
    group_cols = [] if period else ["period"]
    game_totals = period_df.groupBy(*group_cols, "game_id", "game_name").agg(
        hours_watched(F.sum("total_viewer_count"), poll_minutes).alias("hours_watched"),
        F.max("total_viewer_count").alias("max_viewer_count"),
        F.max("total_streamers").alias("max_streamers_count"),
    )
    rank_measures = {
        "rank_by_hours_watched": "hours_watched",
        "rank_by_max_viewer": "max_viewer_count",
    }
    return with_dense_ranks(game_totals, rank_measures, group_cols)


def top_streamers(
    silver: DataFrame,
    period: Period | None,
    as_of: datetime,
    poll_minutes: int = POLL_MINUTES,
) -> DataFrame:
    """Rank every streamer in a period by hours watched and by peak viewers.

    If `period` is None, all three periods are ranked and labelled in the `period` column. Each
    period scans its own dates: in a shared scan, a task would hold up to three groups per streamer.
    """
    if period:
        period_df = filter_trailing_period(silver, period, as_of)
        group_cols = []
    else:
        labelled_dfs = (
            filter_trailing_period(silver, p, as_of).withColumn("period", lit(p.label))
            for p in Period
        )
        period_df = reduce(DataFrame.unionByName, labelled_dfs)
        group_cols = ["period"]
    rank_measures = {
        "rank_by_hours_watched": "hours_watched",
        "rank_by_max_viewers": "max_viewers",
    }
    return with_dense_ranks(
        streamer_totals(period_df, poll_minutes, group_cols), rank_measures, group_cols
    )


def streamer_totals(
    silver: DataFrame, poll_minutes: int = POLL_MINUTES, per: Sequence[str] = ()
) -> DataFrame:
    """Return peak viewers and hours watched per user id, with a separate row for each name used."""
    return silver.groupBy(*per, "user_id", "user_name").agg(
        F.max("viewer_count").alias("max_viewers"),
        hours_watched(F.sum("viewer_count"), poll_minutes).alias("hours_watched"),
    )


def get_top_entries(
    leaderboard: DataFrame,
    spec: LeaderboardSpec,
    limit: int | None = None,
    per: Sequence[str] = (),
) -> DataFrame:
    """Return the top `limit` entries (default: grid size) by hours watched, with their `position`.

    Ties are broken by ascending id, then name, so the result is deterministic.
    """
    sort_cols = [
        desc("hours_watched"),
        asc_nulls_last(spec.id_column),
        asc_nulls_last(spec.name_column),
    ]
    return top_rows(
        leaderboard, spec.grid_size if limit is None else limit, sort_cols, per
    )


def format_grid(top_entries: DataFrame, spec: LeaderboardSpec) -> DataFrame:
    """Sort entries by position and select the grid columns, aliased to the dashboard headings."""
    display_cols = (
        col(column).alias(heading) for column, heading in spec.headings.items()
    )
    return top_entries.orderBy("position").select(*display_cols)


def share_of_hours(
    leaderboard: DataFrame,
    totals: DataFrame,
    spec: LeaderboardSpec,
    num_slices: int = SHARE_SLICES,
    per: Sequence[str] = (),
) -> DataFrame:
    """Split the hours in `totals` (one row per `per` group) into the top entries and 'Other'.

    'Other' is the total minus the top entries' rounded hours. The slices therefore sum exactly to
    the total, but 'Other' can be slightly negative.
    """
    top_slices = get_top_entries(leaderboard, spec, num_slices, per).select(
        *per, "position", col(spec.name_column).alias("name"), "hours_watched"
    )
    other_slice = totals.select(
        *per, lit("Other").alias("name"), col("hours_watched").alias("total")
    )
    group_window = Window.partitionBy(*per)
    top_hours = coalesce(F.sum("hours_watched").over(group_window), lit(0))
    return top_slices.unionByName(other_slice, allowMissingColumns=True).select(
        *per,
        coalesce("position", count("*").over(group_window).cast("int")).alias(
            "position"
        ),
        "name",
        coalesce("hours_watched", col("total") - top_hours).alias("value"),
    )


def shares_by_period(
    silver: DataFrame, spec: LeaderboardSpec, as_of: datetime
) -> DataFrame:
    """Return `share_of_hours` for each of the three periods, from one scan of the snapshots."""
    viewer_totals = (
        explode_periods(silver, as_of)
        .groupBy("period", spec.id_column, spec.name_column)
        .agg(F.sum("viewer_count").alias("viewers"))
    )
    labels = lit([period.label for period in Period])
    all_periods = silver.sparkSession.tvf.explode(labels).toDF("period")
    period_totals = (
        viewer_totals.unionByName(all_periods, allowMissingColumns=True)
        .groupBy("period")
        .agg(hours_watched(F.sum("viewers")).alias("hours_watched"))
    )
    leaderboard = viewer_totals.withColumn(
        "hours_watched", hours_watched(col("viewers"))
    )
    return share_of_hours(leaderboard, period_totals, spec, per=["period"])


def search_streamers(leaderboard: DataFrame, term: str | None) -> DataFrame:
    """Return the top streamers whose names start with `term` (case-insensitive), in rank order.

    The term is matched literally, without wildcards. None or an empty term matches every entry.
    """
    top_entries = (
        get_top_entries(leaderboard, STREAMERS)
        .select("position", "user_name")
        .orderBy("position")
    )
    return (
        top_entries.where(lower("user_name").startswith(lower(lit(term))))
        if term
        else top_entries
    )


def search_for_terms(leaderboard: DataFrame, terms: DataFrame) -> DataFrame:
    """Return the `search_streamers` results for each `term` in `terms`.

    Names are indexed by their short prefixes, which turns the search into an equi-join. The index
    has at most four rows for each of the grid's 1000 entries, so it is safe to broadcast.
    """
    lower_name = lower(coalesce("user_name", lit("")))
    lower_term = lower("term")
    prefixes = (
        substring(lower_name, 1, length) for length in range(_SEARCH_KEY_LENGTH + 1)
    )
    prefix_index = get_top_entries(leaderboard, STREAMERS).select(
        "position",
        "user_name",
        lower_name.alias("lower_name"),
        explode(array_distinct(array(*prefixes))).alias("key"),
    )
    return (
        terms.withColumn("key", substring(lower_term, 1, _SEARCH_KEY_LENGTH))
        .join(broadcast(prefix_index), "key")
        .where(col("lower_name").startswith(lower_term))
        .select("term", "position", "user_name")
    )
