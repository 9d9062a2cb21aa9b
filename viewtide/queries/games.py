"""Game queries: trends, top streamers, audience concentration and switch graph analysis."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from viewtide.graphs.communities import detect_communities
from viewtide.graphs.pagerank import pagerank
from viewtide.operators import audits, games
from viewtide.operators.broadcasts import switch_graph
from viewtide.queries.inputs import AS_OF, read_clean
from viewtide.sources.datasets import read_table


def game_week_over_week(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Compare the last two weeks to find growing, declining, new and inactive games."""
    return games.week_over_week(read_clean(spark, data_dir), as_of)


def leaderboard_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the point-in-time weekly top 100 games for each past refresh, with rank changes."""
    runs_df = read_table(spark, data_dir, "refresh_runs")
    return audits.leaderboard_history(read_clean(spark, data_dir), runs_df)


def top_streamers_per_game(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each game's ten most watched streamers and their share of its watch time."""
    return games.top_streamers_per_game(read_clean(spark, data_dir))


def game_audience_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how concentrated each game's audience is among its streamers."""
    return games.audience_concentration(read_clean(spark, data_dir))


def game_switch_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score games by PageRank on the graph of mid-broadcast game switches."""
    return pagerank(switch_graph(read_clean(spark, data_dir))).toDF("game_id", "score")


def game_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities of games that streamers frequently switch between."""
    communities_df = detect_communities(switch_graph(read_clean(spark, data_dir)))
    return communities_df.toDF("game_id", "community_id", "community_size")
