"""Incremental refresh of the medallion layers: landing to bronze, silver and gold.

Each stage has its own checkpoint and reads only newly appended upstream data.
"""

from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct

from viewtide.operators import cleaning, totals
from viewtide.operators.cleaning import Rules, with_poll_date
from viewtide.periods import as_utc
from viewtide.session import run_concurrently
from viewtide.sources.files import stream_files
from viewtide.sources.landing import (
    build_landing_glob,
    get_ingested_pages,
    drop_ingested_pages,
)
from viewtide.sources.tables import BRONZE, EXPECTATION_COUNTS, GOLD, SEEN_NAMES, SILVER
from viewtide.sources.warehouse import Warehouse
from viewtide.streaming import sinks

sum_game_metrics = sinks.make_sum_combiner(
    "total_streamers", "total_viewer_count", "total_streams"
)


def refresh_bronze(
    warehouse: Warehouse,
    landing_dir: str,
    as_of: datetime,
    ingest_days: int = cleaning.INGEST_DAYS,
    files_per_batch: int | None = None,
) -> None:
    """Append newly landed rows to bronze, skipping those older than the ingest window at `as_of`.

    Landing directories before the window are not listed. Redelivered polls are deduplicated.
    """
    spark = warehouse.spark
    start_date = as_utc(as_of).date() - timedelta(days=ingest_days)
    landing_glob = build_landing_glob(spark, landing_dir, start_date)
    landed = stream_files(spark, landing_glob, BRONZE.columns, files_per_batch)
    recent = cleaning.to_bronze(landed, as_of, ingest_days, BRONZE.columns)
    if warehouse.has_data(BRONZE):
        existing = warehouse.read(BRONZE).where(col("poll_date") >= start_date)
        recent = drop_ingested_pages(recent, get_ingested_pages(existing))
    sinks.append_stream(with_poll_date(recent), warehouse, BRONZE)


def refresh_silver(warehouse: Warehouse, rules: Rules | None = None) -> None:
    """Append the new bronze rows that meet the expectations, and count passes and failures."""
    rules = cleaning.silver_expectations() if rules is None else rules
    bronze = warehouse.read_appended(BRONZE)

    def append_valid_rows() -> None:
        sinks.append_stream(
            with_poll_date(cleaning.to_silver(bronze, rules)), warehouse, SILVER
        )

    def update_expectation_counts() -> None:
        rule_results = struct(*(rule.alias(name) for name, rule in rules.items()))
        evaluated = bronze.select("timestamp", rule_results.alias("met"))
        result_columns = {name: col("met")[name] for name in rules}
        count_results = partial(cleaning.expectation_counts, rules=result_columns)
        sum_counts = sinks.make_sum_combiner("passed", "failed")
        sinks.merge_stream(
            evaluated, warehouse, EXPECTATION_COUNTS, count_results, sum_counts
        )

    run_concurrently(warehouse.spark, [append_valid_rows, update_expectation_counts])


def refresh_gold(warehouse: Warehouse) -> None:
    """Merge new silver rows into the totals per poll and game, however late they arrive."""
    silver = warehouse.read_appended(SILVER).drop("user_name", "language", "started_at")
    sinks.merge_stream(silver, warehouse, GOLD, dated_game_metrics, sum_game_metrics)


def refresh_seen_names(warehouse: Warehouse) -> None:
    """Append the user names that appear in silver for the first time."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        names = totals.unique_streamers(batch)
        sinks.append_new_records(warehouse, SEEN_NAMES, names, batch_id, ["user_name"])

    silver = warehouse.read_appended(SILVER).select("user_name")
    sinks.for_each_batch(silver, warehouse, SEEN_NAMES, write_batch)


def dated_game_metrics(silver: DataFrame) -> DataFrame:
    """Return gold game metrics with the `poll_date` partition column."""
    return with_poll_date(totals.game_metrics(silver))
