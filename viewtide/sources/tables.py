"""Definitions of the tables and views maintained by a refresh."""

from functools import partial

from viewtide import schemas
from viewtide.periods import Period
from viewtide.sources.warehouse import POLL_DATE, Table

BRONZE = Table("bronze", {**schemas.BRONZE, **schemas.PROVENANCE}, POLL_DATE)
SILVER = Table("silver", schemas.SILVER, POLL_DATE)

# Gold also stores stream counts, so platform totals never have to scan silver.
GOLD = Table(
    "gold_game_metrics", {**schemas.GOLD, "total_streams": "bigint"}, POLL_DATE
)

EXPECTATION_COUNTS = Table(
    "expectation_counts",
    {"expectation": "string", "passed": "bigint", "failed": "bigint"},
    POLL_DATE,
)

# Distinct streamer names, stored so that listing them does not scan the full history.
SEEN_NAMES = Table("seen_names", {"user_name": "string"}, {"batch_id": "bigint"})

_GAME_LEADERBOARD_COLUMNS = {
    "game_id": "string",
    "game_name": "string",
    "hours_watched": "bigint",
    "max_viewer_count": "bigint",
    "max_streamers_count": "bigint",
    "rank_by_hours_watched": "int",
    "rank_by_max_viewer": "int",
}
_STREAMER_LEADERBOARD_COLUMNS = {
    "user_id": "string",
    "user_name": "string",
    "max_viewers": "bigint",
    "hours_watched": "bigint",
    "rank_by_hours_watched": "int",
    "rank_by_max_viewers": "int",
}
_TOTALS_COLUMNS = {
    "total_viewers": "bigint",
    "total_streams": "bigint",
    "unique_games": "bigint",
}

_view = partial(Table, versioned=True)

TOP_GAMES = {
    period: _view(f"top_games_{period.label}", _GAME_LEADERBOARD_COLUMNS)
    for period in Period
}
TOP_STREAMERS = {
    period: _view(f"top_streamers_{period.label}", _STREAMER_LEADERBOARD_COLUMNS)
    for period in Period
}
PERIOD_METRICS = {
    period: _view(
        f"latest_stream_metrics_{period.label}",
        {**_TOTALS_COLUMNS, "hours_watched": "bigint"},
    )
    for period in Period
}
LATEST_METRICS = _view("latest_stream_metrics", _TOTALS_COLUMNS)
UNIQUE_STREAMERS = _view("unique_streamers", {"user_name": "string"})

VIEWS = (
    *TOP_GAMES.values(),
    *TOP_STREAMERS.values(),
    *PERIOD_METRICS.values(),
    LATEST_METRICS,
    UNIQUE_STREAMERS,
)
DATASETS = (BRONZE, SILVER, GOLD, *VIEWS)
