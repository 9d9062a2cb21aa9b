"""Exactly-once streaming sinks for Parquet tables.

Data can arrive weeks late and must still be counted, so no watermark could finalize a group and
Spark's state store would grow without bound. The target table holds the state instead: each
micro-batch is aggregated and merged into only the affected partitions.

After a failure, Spark replays the incomplete batch with the same id. Every sink here is idempotent
and produces the same table regardless of where the first attempt failed.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import DataStreamWriter

from viewtide.sources import storage
from viewtide.sources.warehouse import Table, Warehouse

Transform = Callable[[DataFrame], DataFrame]

_BATCH_MARKER = "_batch_"


def append_stream(df: DataFrame, warehouse: Warehouse, table: Table) -> None:
    """Append all available rows from a stream to a table, then stop."""
    writer = df.select(*table.all_columns).writeStream.partitionBy(
        *table.partition_names
    )
    writer = writer.options(**storage.enable_concurrent_writers(df.sparkSession))
    _run_until_complete(
        writer.format("parquet").option("path", warehouse.path(table)), warehouse, table
    )


def for_each_batch(
    df: DataFrame,
    warehouse: Warehouse,
    table: Table,
    write_batch: Callable[[DataFrame, int], object],
) -> None:
    """Write to `table` by calling `write_batch` with each available batch and its id, then stop.

    Spark cannot prune columns across `foreachBatch`, so `df` should have only the required ones.
    """
    warehouse.create(table)
    _run_until_complete(df.writeStream.foreachBatch(write_batch), warehouse, table)


def merge_stream(
    df: DataFrame,
    warehouse: Warehouse,
    table: Table,
    aggregate: Transform,
    combine: Transform,
) -> None:
    """Aggregate each available batch and merge it into a table, then stop."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        merge_batch(warehouse, table, aggregate(batch), batch_id, combine)

    for_each_batch(df, warehouse, table, write_batch)


def make_sum_combiner(*measures: str) -> Transform:
    """Return a transform that sums `measures`, grouping by all other columns."""

    def combine(df: DataFrame) -> DataFrame:
        group_keys = [name for name in df.columns if name not in measures]
        return df.groupBy(*group_keys).agg(
            *(F.sum(name).alias(name) for name in measures)
        )

    return combine


def merge_batch(
    warehouse: Warehouse,
    table: Table,
    updates: DataFrame,
    batch_id: int,
    combine: Transform,
) -> Column:
    """Merge `updates` into the affected partitions and return a filter for those partitions.

    `updates` must have the table's columns and one row per key. `combine` reduces the union of
    existing rows and updates back to one row per key.
    """
    updates = updates.select(*table.all_columns)
    partition_filter = lit(True)
    if warehouse.has_data(table):
        updates = storage.checkpointed(updates)
        partition_filter = build_partition_filter_from_rows(
            updates, table.partition_names[0]
        )
    snapshot = get_or_create_pre_batch_snapshot(
        warehouse, table, batch_id, partition_filter
    )
    merged = updates if snapshot is None else combine(snapshot.unionByName(updates))
    warehouse.replace_partitions(table, merged)
    return partition_filter


def get_or_create_pre_batch_snapshot(
    warehouse: Warehouse, table: Table, batch_id: int, predicate: Column
) -> DataFrame | None:
    """Return the pre-batch state of the rows matching `predicate`, or None if the table was empty.

    The first attempt at a batch snapshots these rows and writes a marker with the batch id.
    Retries find the marker and reuse the snapshot, so partial writes by a failed attempt do not
    affect the result.
    """
    snapshot_table = _get_snapshot_table(table)
    latest_batch_id = get_latest_batch_id(warehouse, table)
    if batch_id < latest_batch_id:
        raise ValueError(
            f"{table.name} is at batch {latest_batch_id}, so batch {batch_id} is out of order"
        )
    if batch_id > latest_batch_id:
        if warehouse.has_data(table):
            warehouse.replace(snapshot_table, warehouse.read(table).where(predicate))
        storage.make_marker(
            warehouse.spark,
            f"{warehouse.path(snapshot_table)}/{_BATCH_MARKER}{batch_id}",
        )
    return read_snapshot(warehouse, table)


def read_snapshot(warehouse: Warehouse, table: Table) -> DataFrame | None:
    """Return a table's latest pre-batch snapshot, if any."""
    snapshot_table = _get_snapshot_table(table)
    return (
        warehouse.read(snapshot_table) if warehouse.has_data(snapshot_table) else None
    )


def get_latest_batch_id(warehouse: Warehouse, table: Table) -> int:
    """Return the id of the latest batch that started merging into a table, or -1 if none has."""
    file_names = storage.list_names(
        warehouse.spark, warehouse.path(_get_snapshot_table(table))
    )
    batch_ids = (
        name.removeprefix(_BATCH_MARKER)
        for name in file_names
        if name.startswith(_BATCH_MARKER)
    )
    return max(map(int, batch_ids), default=-1)


def append_new_records(
    warehouse: Warehouse,
    table: Table,
    df: DataFrame,
    batch_id: int,
    key_columns: Sequence[str],
) -> None:
    """Append rows whose key was not written by an earlier batch. `df` must already be deduplicated.

    The table's innermost partition column is `batch_id`. Each batch writes only to its own
    partitions, so completed batches are never modified and a retry overwrites the failed attempt.

    A composite key should start with its coarsest column, such as the poll timestamp. Existing rows
    are filtered on that column before the shuffle, which keeps small late-arriving batches cheap.
    """
    if warehouse.has_data(table):
        df = storage.checkpointed(df)
        existing = warehouse.read(table).where(col("batch_id") < batch_id)
        for partition_column in table.partition_names[:-1]:
            existing = existing.where(
                build_partition_filter_from_rows(df, partition_column)
            )
        if len(key_columns) > 1:
            key_prefixes = storage.broadcast_if_small(
                df.select(key_columns[0]).distinct().toDF("group")
            )
            existing = existing.join(
                key_prefixes,
                col(key_columns[0]).eqNullSafe(key_prefixes["group"]),
                "left_semi",
            )
        join_conditions = [df[name].eqNullSafe(existing[name]) for name in key_columns]
        df = df.join(existing, join_conditions, "left_anti")
    warehouse.replace_partitions(table, df.withColumn("batch_id", lit(batch_id)))


def get_partition_values(df: DataFrame, partition_column: str) -> set:
    """Return the distinct values of a partition column, one per partition directory."""
    return {value for (value,) in df.select(partition_column).distinct().collect()}


def build_partition_filter(partition_column: str, values: set) -> Column:
    """Return a filter for the given partition values, using literals for partition pruning."""
    in_values = col(partition_column).isin(sorted(values - {None}))
    return in_values | col(partition_column).isNull() if None in values else in_values


def build_partition_filter_from_rows(df: DataFrame, partition_column: str) -> Column:
    """Return a filter for the partition values present in `df`."""
    return build_partition_filter(
        partition_column, get_partition_values(df, partition_column)
    )


def _get_snapshot_table(table: Table) -> Table:
    return Table(f"_progress/{table.name}/before", table.all_columns)


def _run_until_complete(
    writer: DataStreamWriter, warehouse: Warehouse, table: Table
) -> None:
    checkpoint_path = f"{warehouse.root}/_progress/{table.name}/stream"
    if warehouse.has_data(table) and not storage.list_names(
        warehouse.spark, checkpoint_path
    ):
        # Without a checkpoint, reprocessing from the start would duplicate or hide existing rows.
        raise ValueError(
            f"{warehouse.path(table)} has rows, but no record of a stream's progress"
        )
    query = (
        writer.option("checkpointLocation", checkpoint_path)
        .trigger(availableNow=True)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
