"""End-to-end CLI tests, from stored API pages to the dashboard."""

import pyarrow.parquet as pq
import pytest

from tests.support import assert_same_table, collect_rows, run_sql
from viewtide import Period, Warehouse
from viewtide.cli import main
from viewtide.queries.sql import plain_sql
from viewtide.sources.tables import TOP_GAMES

AS_OF_ARGS = ["--as-of", "2024-03-12T18:45:00-05:00"]


def test_land_refresh_dashboard_and_compact(spark, awkward_dir, tmp_path, capsys):
    landing_dir, warehouse_dir, page_dir = (
        str(tmp_path / name) for name in ("landing", "warehouse", "page")
    )
    main(["land", f"{awkward_dir}/api_pages.parquet", landing_dir], spark)
    main(["refresh", landing_dir, warehouse_dir, *AS_OF_ARGS], spark)
    main(
        [
            "dashboard",
            warehouse_dir,
            "--timescale",
            "Week",
            *AS_OF_ARGS,
            "--output",
            page_dir,
        ],
        spark,
    )
    main(["reconcile", warehouse_dir], spark)
    main(["compact", landing_dir, warehouse_dir, "--since", "2024-03-12"], spark)
    main(
        ["compact", landing_dir, warehouse_dir, "--output", str(tmp_path / "dates")],
        spark,
    )

    stdout = capsys.readouterr().out
    assert all(word in stdout for word in ("failed", "top_games_week", "true"))
    daily_stats = pq.read_table(tmp_path / "dates").to_pydict()
    assert sum(daily_stats["row_count"]) == len(
        run_sql(awkward_dir, plain_sql("land_poll_snapshots"))
    )
    assert all(daily_stats["last_landed_at"])
    games = [
        row[1:] for row in collect_rows(pq.read_table(page_dir)) if row[0] == "games"
    ]
    expected = run_sql(awkward_dir, plain_sql("pages_to_top_games")).drop_columns(
        "game_id"
    )
    assert sorted(games) == sorted(collect_rows(expected))


def test_assemble_with_custom_time_zone(spark, awkward_dir, tmp_path):
    paths = [
        f"{awkward_dir}/api_pages.parquet",
        f"{tmp_path}/landing",
        f"{tmp_path}/tables",
    ]
    main(
        [
            "assemble",
            *paths,
            "--zone",
            "Asia/Tokyo",
            "--output",
            str(tmp_path / "polls"),
        ],
        spark,
    )
    expected = run_sql(awkward_dir, plain_sql("stream_poll_assembly"))
    assert_same_table(pq.read_table(tmp_path / "polls"), expected)
    assert (tmp_path / "landing/year=2024/month=3/day=13").is_dir()


def test_backfill_reads_both_layouts(spark, awkward_dir, tmp_path):
    input_paths = [
        f"{awkward_dir}/{name}_snapshots.parquet" for name in ("stream", "archived")
    ]
    main(["backfill", *input_paths, str(tmp_path), *AS_OF_ARGS], spark)
    gold_df = spark.read.parquet(str(tmp_path / "gold_game_metrics"))
    expected = run_sql(awkward_dir, plain_sql("backfill_game_metrics"))
    assert_same_table(gold_df.select(*expected.column_names), expected)
    leaderboard_df = Warehouse(spark, str(tmp_path)).read(TOP_GAMES[Period.WEEK])
    assert_same_table(
        leaderboard_df, run_sql(awkward_dir, plain_sql("top_games", period="week"))
    )


def test_query_accepts_as_of_time(spark, awkward_dir, tmp_path):
    output_dir = str(tmp_path / "totals")
    future_as_of_args = ["--as-of", "2030-01-01"]
    main(
        [
            "query",
            "period_metrics_week",
            awkward_dir,
            *future_as_of_args,
            "--output",
            output_dir,
        ],
        spark,
    )
    assert collect_rows(pq.read_table(output_dir)) == [(None, 0, 0, None)]


@pytest.mark.parametrize(
    "arguments",
    [
        ["query", "no_such_query", "data"],
        ["query", "poll_turnover", "data", *AS_OF_ARGS],
        ["dashboard", "warehouse", "--timescale", "Month"],
    ],
)
def test_rejects_invalid_arguments(spark, arguments):
    with pytest.raises(SystemExit):
        main(arguments, spark)
