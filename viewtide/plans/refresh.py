"""Scheduled incremental refresh: ingest newly landed files, update all datasets, then stop."""

from collections.abc import Collection
from datetime import datetime
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit

from viewtide.functions.measures import POLL_MINUTES
from viewtide.operators.cleaning import INGEST_DAYS, Rules
from viewtide.periods import as_utc
from viewtide.plans.views import refresh_views
from viewtide.session import run_concurrently
from viewtide.sources import tables
from viewtide.sources.warehouse import Table, Warehouse
from viewtide.streaming import layers


def refresh(
    warehouse: Warehouse,
    landing_dir: str,
    as_of: datetime | None = None,
    *,
    views: Collection[Table] = tables.VIEWS,
    rules: Rules | None = None,
    ingest_days: int = INGEST_DAYS,
    poll_minutes: int = POLL_MINUTES,
    files_per_batch: int | None = None,
) -> None:
    """Refresh bronze, silver, gold and the views using a single `as_of` time (default: now).

    Each run processes the new files plus one week of history. Runs are idempotent, and one that is
    interrupted at any point is completed by the next. Rows more than `ingest_days` calendar days
    old on arrival are dropped; increase it to load history on the first run.
    """
    as_of = as_utc(as_of)
    layers.refresh_bronze(warehouse, landing_dir, as_of, ingest_days, files_per_batch)
    layers.refresh_silver(warehouse, rules)
    aggregation_jobs = [layers.refresh_gold]
    if tables.UNIQUE_STREAMERS in views or warehouse.has_data(tables.SEEN_NAMES):
        aggregation_jobs.append(layers.refresh_seen_names)
    run_concurrently(
        warehouse.spark, (partial(job, warehouse) for job in aggregation_jobs)
    )
    refresh_views(warehouse, as_of, views, poll_minutes)


def dataset_report(warehouse: Warehouse) -> DataFrame:
    """Return each dataset's row count and, where available, its total hours watched."""

    def summarize_table(table: Table) -> DataFrame:
        hours = (
            F.sum("hours_watched") if "hours_watched" in table.columns else lit(None)
        )
        return warehouse.read(table).agg(
            lit(table.name).alias("dataset"),
            count("*").alias("row_count"),
            hours.cast("long").alias("hours_watched"),
        )

    return reduce(DataFrame.unionByName, map(summarize_table, tables.DATASETS))


def reconcile(warehouse: Warehouse) -> DataFrame:
    """Reconcile bronze, silver and gold for each poll date.

    A date is `consistent` if all bronze rows were validated, expectation failures account for the
    rows missing from silver, gold and silver viewer totals match, and there are no
    `miscounted_polls` (polls whose bronze row count differs from the count written at landing).
    """
    validation_counts_df = (
        warehouse.read(tables.EXPECTATION_COUNTS)
        .groupBy("poll_date")
        .agg(
            F.max(col("passed") + col("failed")).alias("judged_rows"),
            F.sum("failed").alias("failures"),
            F.max("failed").alias("most_failures"),
        )
    )
    polls_df = (
        warehouse.read(tables.BRONZE)
        .groupBy("poll_date", "timestamp", "poll_rows")
        .count()
    )
    mismatch_count = count_if(col("count") != col("poll_rows")).alias(
        "miscounted_polls"
    )
    silver_by_date, gold_by_date = (
        warehouse.read(table).groupBy("poll_date")
        for table in (tables.SILVER, tables.GOLD)
    )
    layer_totals = [
        polls_df.groupBy("poll_date").agg(
            F.sum("count").alias("bronze_rows"), mismatch_count
        ),
        validation_counts_df,
        silver_by_date.agg(
            count("*").alias("silver_rows"),
            F.sum("viewer_count").alias("silver_viewers"),
        ),
        gold_by_date.agg(F.sum("total_viewer_count").alias("gold_viewers")),
    ]
    daily_df = reduce(
        lambda left, right: left.join(right, "poll_date", "full"), layer_totals
    )
    dropped_count = col("bronze_rows") - col("silver_rows")
    is_consistent = (
        (col("judged_rows") == col("bronze_rows"))
        & (col("miscounted_polls") == 0)
        & dropped_count.between(col("most_failures"), col("failures"))
        & (col("gold_viewers") == col("silver_viewers"))
    )
    return (
        daily_df.fillna(0).withColumn("consistent", is_consistent).drop("most_failures")
    )
