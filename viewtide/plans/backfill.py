"""Batch backfill of the silver and gold tables."""

from pyspark.sql import DataFrame

from viewtide.operators.cleaning import Rules, to_silver, with_poll_date
from viewtide.operators.totals import game_metrics
from viewtide.sources.tables import GOLD, SILVER
from viewtide.sources.warehouse import Warehouse
from viewtide.streaming.sinks import build_partition_filter, get_partition_values


def backfill(
    warehouse: Warehouse, landed_df: DataFrame, rules: Rules | None = None
) -> DataFrame:
    """Backfill silver and gold from landed rows of any age or schema version, and return gold.

    Every date partition in the input is overwritten, even if it has no valid rows, so the input
    must contain complete dates. Other partitions are unchanged. A warehouse managed by `refresh`
    raises ValueError: its readers use the streaming sink's metadata log and would miss new files.
    """
    if warehouse.is_stream_sink(SILVER):
        raise ValueError(
            f"{warehouse.root} is kept by refresh: backfill into another folder"
        )
    dates = get_partition_values(with_poll_date(landed_df), "poll_date") - {None}
    warehouse.replace_dates(SILVER, with_poll_date(to_silver(landed_df, rules)), dates)
    silver_df = warehouse.read(SILVER).where(build_partition_filter("poll_date", dates))
    warehouse.replace_dates(GOLD, with_poll_date(game_metrics(silver_df)), dates)
    return warehouse.read(GOLD)
