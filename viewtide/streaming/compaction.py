"""Compaction of small landing files into a history table with few files per date.

Each date is partitioned into size tiers, where tier n holds fewer than 10^n rows. New rows go to
the smallest tier that fits them. On overflow, that tier's existing rows are promoted to the next
tier in the same way. This avoids rewriting a whole date for a late-arriving row.
"""

import datetime
from collections.abc import Collection, Mapping
from functools import partial, reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_distinct, lit, when

from viewtide import schemas
from viewtide.operators.cleaning import with_poll_date
from viewtide.sources.files import stream_files
from viewtide.sources.landing import (
    LANDED_PAGE_KEY,
    build_landing_glob,
    get_ingested_pages,
    drop_ingested_pages,
)
from viewtide.sources.storage import checkpointed
from viewtide.sources.warehouse import POLL_DATE, Table, Warehouse
from viewtide.streaming import sinks

HISTORY = Table(
    "snapshot_history",
    {**schemas.LANDED, "batch_id": "bigint"},
    {**POLL_DATE, "tier": "int"},
)

Date = datetime.date | None
Tier = tuple[Date, int]

# Placeholder tier for incoming rows that have not been written yet.
_INCOMING_TIER = 0


def compact_landing(
    warehouse: Warehouse,
    landing_dir: str,
    files_per_batch: int | None = None,
    since: Date = None,
) -> None:
    """Compact all unprocessed landing files into the history table.

    All landed columns are preserved, and redelivered polls are deduplicated. Landing files and
    dates with no new rows are left unchanged. If `since` is set, directories for earlier polls are
    not listed, so late files in them are only picked up by a run without `since`.
    """
    source_path = (
        build_landing_glob(warehouse.spark, landing_dir, since)
        if since
        else landing_dir
    )
    landed = stream_files(warehouse.spark, source_path, schemas.LANDED, files_per_batch)
    sinks.for_each_batch(
        with_poll_date(landed), warehouse, HISTORY, partial(_compact_batch, warehouse)
    )


def history_summary(warehouse: Warehouse) -> DataFrame:
    """Return history statistics per date. Rows without a timestamp fall under the null date."""
    return (
        warehouse.read(HISTORY)
        .groupBy("poll_date")
        .agg(
            count("*").alias("row_count"),
            count_distinct("timestamp").alias("polls"),
            F.sum("viewer_count").alias("viewer_sum"),
            F.max("landed_at").alias("last_landed_at"),
        )
    )


def _compact_batch(warehouse: Warehouse, landed: DataFrame, batch_id: int) -> None:
    """Merge a batch into the affected tiers of its dates, and raise on a row count mismatch."""
    metadata_columns = {
        "batch_id": lit(batch_id).cast("bigint"),
        "tier": lit(_INCOMING_TIER),
    }
    df, tier_sizes = _drop_compacted_pages(
        warehouse, landed.withColumns(metadata_columns), batch_id
    )
    is_new_merge = warehouse.has_data(HISTORY) and batch_id > sinks.get_latest_batch_id(
        warehouse, HISTORY
    )
    if is_new_merge:
        tier_sizes = _add_affected_tier_sizes(tier_sizes, warehouse.read(HISTORY))
    affected_tiers = _plan_tier_merges(tier_sizes)

    # A retried batch reads the snapshot from its first attempt, so it gets the same merge plan.
    snapshot = sinks.get_or_create_pre_batch_snapshot(
        warehouse, HISTORY, batch_id, _in_tiers(affected_tiers)
    )
    if snapshot is not None:
        df = df.unionByName(snapshot)
        if not is_new_merge:
            tier_sizes |= _count_rows_by_tier(snapshot)
    merge_plan = _plan_tier_merges(tier_sizes)
    target_tier_exprs = (
        when(
            _in_tiers([tier for tier in merge_plan if merge_plan[tier] == tier_no]),
            tier_no,
        )
        for tier_no in set(merge_plan.values())
    )
    warehouse.replace_partitions(
        HISTORY, df.withColumn("tier", coalesce(*target_tier_exprs, "tier"))
    )

    target_filter = _in_tiers(
        [(date, tier_no) for (date, _), tier_no in merge_plan.items()]
    )
    written = warehouse.read(HISTORY).where(target_filter).count()
    expected = sum(tier_sizes.values())
    if written != expected:
        raise RuntimeError(
            f"Compaction wrote {written} rows where {expected} were expected"
        )


def _drop_compacted_pages(
    warehouse: Warehouse, landed: DataFrame, batch_id: int
) -> tuple[DataFrame, dict[Tier, int]]:
    """Drop pages compacted by earlier batches; return the remaining rows and their counts by tier.

    After a failure, some of those pages exist only in the pre-batch snapshot.
    """
    snapshot = sinks.read_snapshot(warehouse, HISTORY)
    if snapshot is None and not warehouse.has_data(HISTORY):
        return landed, _count_rows_by_tier(landed)
    existing = (
        warehouse.read(HISTORY)
        if snapshot is None
        else warehouse.read(HISTORY).unionByName(snapshot)
    )

    # Every scan of a batch reads all its columns, so derive dates and sizes from one aggregation.
    page_counts = checkpointed(
        landed.groupBy("poll_date", "tier", *LANDED_PAGE_KEY).count()
    )
    date_filter = sinks.build_partition_filter_from_rows(
        page_counts.dropna(subset=LANDED_PAGE_KEY), "poll_date"
    )
    ingested_pages = get_ingested_pages(
        existing.where((col("batch_id") < batch_id) & date_filter)
    )
    tier_sizes = _count_rows_by_tier(
        drop_ingested_pages(page_counts, ingested_pages), weight="count"
    )
    return drop_ingested_pages(landed, ingested_pages), tier_sizes


def _add_affected_tier_sizes(
    incoming_sizes: Mapping[Tier, int], history: DataFrame
) -> dict[Tier, int]:
    """Add the row counts of the target tiers. A higher tier is read only after an overflow."""
    tier_sizes = dict(incoming_sizes)
    while uncounted := _plan_tier_merges(tier_sizes).keys() - tier_sizes.keys():
        tier_sizes |= dict.fromkeys(uncounted, 0) | _count_rows_by_tier(
            history.where(_in_tiers(uncounted))
        )
    return tier_sizes


def _plan_tier_merges(tier_sizes: Mapping[Tier, int]) -> dict[Tier, int]:
    """Map each date's incoming tier, and every existing tier it affects, to a target tier."""
    merge_plan = {}
    for date in [date for date, tier_no in tier_sizes if tier_no == _INCOMING_TIER]:
        source = _INCOMING_TIER
        target = len(str(tier_sizes[date, _INCOMING_TIER]))
        while (
            tier_sizes[date, source] + tier_sizes.get((date, target), 0) >= 10**target
        ):
            merge_plan[date, source] = target
            source, target = target, target + 1
        merge_plan[date, source] = merge_plan[date, target] = target
    return merge_plan


def _count_rows_by_tier(df: DataFrame, weight: str | None = None) -> dict[Tier, int]:
    count_expr = F.sum(weight) if weight else count("*")
    tier_counts = df.groupBy("poll_date", "tier").agg(count_expr).collect()
    return {(date, tier_no): size for date, tier_no, size in tier_counts}


def _in_tiers(tiers: Collection[Tier]) -> Column:
    def build_tier_filter(selected_tier_no: int) -> Column:
        dates = {date for date, tier_no in tiers if tier_no == selected_tier_no}
        return (col("tier") == selected_tier_no) & sinks.build_partition_filter(
            "poll_date", dates
        )

    return reduce(
        or_, map(build_tier_filter, {tier_no for _, tier_no in tiers}), lit(False)
    )
