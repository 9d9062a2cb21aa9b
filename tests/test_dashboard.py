"""Tests for the views and dashboard after a single refresh of the golden dataset."""

import pytest

from tests import golden
from tests.support import collect_rows, collect_sorted_rows, write_parquet_file
from viewtide import Dashboard, Period, Warehouse, refresh
from viewtide.operators.totals import headline_cards
from viewtide.sources import tables


@pytest.fixture(scope="module")
def refreshed(spark, tmp_path_factory) -> Warehouse:
    base_dir = tmp_path_factory.mktemp("dashboard")
    write_parquet_file(base_dir / "landing/2024/1/30/poll.parquet", golden.ROWS)
    warehouse = Warehouse(spark, str(base_dir / "warehouse"))
    refresh(warehouse, str(base_dir / "landing"), golden.AS_OF)
    return warehouse


@pytest.fixture(scope="module")
def dashboard(refreshed) -> Dashboard:
    return Dashboard(refreshed, golden.AS_OF)


def test_games_tie_on_hours_watched_but_not_peak_viewers(refreshed):
    assert collect_sorted_rows(refreshed.read(tables.TOP_GAMES[Period.HOUR])) == [
        ("g1", "Chess", 9, 24, 2, 1, 2),
        ("g2", "Go", 9, 34, 1, 1, 1),
        ("g3", "Art", 1, 2, 0, 2, 3),
    ]


def test_streamer_with_null_id_is_ranked(refreshed):
    assert collect_sorted_rows(refreshed.read(tables.TOP_STREAMERS[Period.HOUR])) == [
        ("u1", "Ann", 20, 8, 2, 2),
        ("u2", "andy", 4, 1, 3, 3),
        ("u3", "Bo", 34, 9, 1, 1),
        (None, "Cy", 2, 1, 3, 4),
    ]


def test_totals(dashboard):
    assert collect_rows(dashboard.latest_metrics()) == [(60, 4, 3)]
    assert collect_rows(dashboard.period_metrics()) == [(70, 5, 3, 18)]
    assert collect_rows(dashboard.period_metrics("Day")) == [(76, 6, 3, 19)]
    assert collect_rows(dashboard.period_metrics("Week")) == [(116, 7, 3, 29)]


def test_cards_use_thousands_separators(spark):
    schema = "total_viewers long, total_streams long, unique_games long"
    cards_df = headline_cards(spark.createDataFrame([(None, 1234567, 0)], schema))
    assert collect_rows(cards_df.select("title", "content")) == [
        ("Current Viewers", None),
        ("Current Channels", "1,234,567"),
        ("Current Games", "0"),
    ]


def test_shares_sum_to_total_even_if_other_is_negative(dashboard):
    expected = [(1, "Chess", 9), (2, "Go", 9), (3, "Art", 1), (4, "Other", -1)]
    assert collect_sorted_rows(dashboard.game_share()) == expected
    assert (
        sum(value for *_, value in collect_rows(dashboard.streamer_share("Week"))) == 29
    )


def test_grids_have_display_headers_and_are_sorted(dashboard):
    games_df = dashboard.game_grid("Day")
    streamers_df = dashboard.streamer_grid()
    assert streamers_df.columns == ["Name", "Hours Watched", "Highest # of Viewers"]
    assert games_df.columns == [*streamers_df.columns, "Highest # of Streamers"]
    assert collect_rows(games_df) == [
        ("Go", 10, 34, 1),
        ("Chess", 9, 24, 2),
        ("Art", 1, 2, 0),
    ]
    assert [name for name, *_ in collect_rows(streamers_df)] == [
        "Bo",
        "Ann",
        "andy",
        "Cy",
    ]


@pytest.mark.parametrize(
    ("streamer", "viewers"),
    [
        (None, [40, 6, 10, 60]),
        ("", [40, 6, 10, 60]),
        ("Ann", [10, 20]),
        ("ann", []),
        ("'--", []),
    ],
)
def test_viewer_series_optionally_filters_by_exact_name(dashboard, streamer, viewers):
    assert [
        total for *_, total in collect_rows(dashboard.viewer_series(streamer))
    ] == viewers


@pytest.mark.parametrize(
    ("term", "names"),
    [
        ("AN", ["Ann_tv", "Ann", "andy"]),
        ("ann_", ["Ann_tv"]),
        ("a_", []),
        ("%", []),
        (None, ["Ann_tv", "Bo", "Ann", "andy", "Cy"]),
    ],
)
def test_search_matches_case_insensitive_literal_prefix(dashboard, term, names):
    assert [name for _, name in collect_rows(dashboard.search_streamers(term))] == names


def test_opening_page_uses_selected_timescale(dashboard):
    page = collect_sorted_rows(dashboard.opening_page("Week"))
    assert ("cards", 1, "Current Viewers", 60) in page
    assert ("series", 1, "Jan 25 09:00", 40) in page
    assert ("games", 1, "Chess", 19) in page
    with pytest.raises(ValueError, match="Unknown timescale"):
        dashboard.opening_page("Fortnight")


def test_datasets_can_be_queried_in_sql(spark, refreshed):
    refreshed.register(*tables.DATASETS)
    top_games_df = spark.sql(
        "SELECT game_name FROM top_games_day WHERE rank_by_hours_watched = 1"
    )
    assert collect_rows(top_games_df) == [("Go",)]


def test_viewer_series_prunes_partitions_and_columns(dashboard, capsys):
    dashboard.viewer_series("Ann").explain("formatted")
    plan = capsys.readouterr().out
    assert ">= 2024-01-23)]" in plan.split("PartitionFilters")[1].splitlines()[0]
    assert "EqualTo(user_name,Ann)" in plan
    assert "struct<timestamp:timestamp,viewer_count:bigint,user_name:string>" in plan
