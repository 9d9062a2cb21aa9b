"""Readers for dataset directories, which hold one `<name>.parquet` file or directory per table."""

from pyspark.sql import DataFrame, SparkSession

from viewtide import schemas
from viewtide.sources.files import read_files, stream_files

INPUT_TABLES = {
    "stream_snapshots": schemas.SNAPSHOT,
    "archived_snapshots": schemas.ARCHIVED_SNAPSHOT,
    "api_pages": schemas.API_PAGE,
    "dashboard_requests": schemas.DASHBOARD_REQUEST,
    "game_catalog": schemas.CATALOG_GAME,
    "poll_log": schemas.POLLER_RUN,
    "refresh_runs": schemas.REFRESH_RUN,
}


def table_path(data_dir: str, table_name: str) -> str:
    """Return the path of an input table within a dataset."""
    return f"{data_dir}/{table_name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return read_files(spark, table_path(data_dir, table_name), INPUT_TABLES[table_name])


def stream_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table as a streaming file source."""
    return stream_files(
        spark, table_path(data_dir, table_name), INPUT_TABLES[table_name]
    )
