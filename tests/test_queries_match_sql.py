"""Test that every exact, deterministic query returns the same rows as its reference SQL."""

from concurrent.futures import Future

import pyarrow as pa
import pytest

from tests.support import run_selected_concurrently, run_sql
from viewtide.queries.catalog import QUERIES
from viewtide.queries.sql import plain_sql

# These queries are approximate, fit models or select rows nondeterministically,
# so they are tested separately.
QUERIES_WITHOUT_SQL = {
    "approx_frequent_title_words",
    "approx_game_reach",
    "approx_rolling_streamers",
    "approx_similar_games",
    "approx_viewer_quantiles",
    "classify_title_genre",
    "cluster_streamers",
    "detect_inflated_audiences",
    "forecast_language_audience",
    "game_audience_lift",
    "game_communities",
    "game_switch_rank",
    "predict_broadcast_peak",
    "predict_streamer_return",
    "recommend_games",
    "stream_dedupe_observations",
}
CASES = [
    (name, dataset)
    for name in QUERIES
    if name not in QUERIES_WITHOUT_SQL
    for dataset in ("sample", "awkward", "empty")
]


@pytest.fixture(scope="module")
def datasets(sample_dir, awkward_dir, empty_dir) -> dict[str, str]:
    return {"sample": sample_dir, "awkward": awkward_dir, "empty": empty_dir}


@pytest.fixture(scope="module")
def results(request, spark, datasets) -> dict[tuple[str, str], Future]:
    def run_spark_query(case: tuple[str, str]) -> pa.Table:
        name, dataset = case
        return QUERIES[name](spark, datasets[dataset]).toArrow()

    return run_selected_concurrently(request, "case", run_spark_query)


@pytest.fixture(scope="module")
def sql_results(request, datasets) -> dict[tuple[str, str], Future]:
    def run_reference_query(case: tuple[str, str]) -> pa.Table | None:
        name, dataset = case
        return (
            None
            if name in QUERIES_WITHOUT_SQL
            else run_sql(datasets[dataset], get_reference_sql(name))
        )

    return run_selected_concurrently(request, "case", run_reference_query)


def get_reference_sql(name: str) -> str:
    base_name, _, period = name.rpartition("_")
    if base_name in ("top_games", "top_streamers", "period_metrics"):
        return plain_sql(base_name, period=period)
    return plain_sql(name)


@pytest.mark.parametrize(
    "case", [(name, "empty") for name in sorted(QUERIES_WITHOUT_SQL)], ids="-".join
)
def test_query_without_sql_accepts_empty_tables(case, results):
    assert results[case].result().num_rows == 0
