"""Platform-wide viewership trends."""

from pyspark.sql import DataFrame, SparkSession

from viewtide.operators import series, trends
from viewtide.queries.inputs import read_clean
from viewtide.sources.datasets import read_table
from viewtide.sources.warehouse import Table, Warehouse

AUDIENCE_CUBE = Table(
    "audience_cube",
    {
        "rolled_up": "int",
        "poll_date": "date",
        "game_id": "string",
        "language": "string",
        "observations": "bigint",
        "streamers": "bigint",
        "hours_watched": "bigint",
    },
)


def daily_platform_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily hours watched and peak audience, with the week-over-week change."""
    return trends.daily_platform_trend(read_clean(spark, data_dir))


def audience_by_hour_of_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean viewer and stream counts by language, local weekday and hour."""
    return trends.audience_by_hour_of_week(read_clean(spark, data_dir))


def audience_cube(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Materialize a cube of totals over date, game and language for drill-down queries."""
    warehouse = Warehouse(spark, out_dir)
    warehouse.replace(AUDIENCE_CUBE, trends.audience_cube(read_clean(spark, data_dir)))
    return warehouse.read(AUDIENCE_CUBE)


def viewer_series_gap_filled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a resampled, smoothed audience series, corrected for missed and duplicate polls."""
    return series.gap_filled_series(read_clean(spark, data_dir))


def genre_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily streaming activity and viewership by genre."""
    catalog = read_table(spark, data_dir, "game_catalog")
    return trends.genre_trends(read_clean(spark, data_dir), catalog)


def tag_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank free-form stream tags by hours watched."""
    return trends.tag_leaderboard(read_clean(spark, data_dir))
