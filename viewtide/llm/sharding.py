"""Resharding: change the number or sizes of a table's shards with minimal data movement.

A shard is an ordered list of Parquet files. Resharding measures the old shards, plans block
transfers between them, and rewrites only the files that lose rows. Other files are reused in place.
No file is modified or deleted, so the old layout remains readable, and no text is shuffled.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    floor,
    lit,
    octet_length,
    row_number,
    struct,
)
from pyspark.sql.types import StructType

from viewtide.llm.transfers import MoveCost, Transfer, bytes_moved, plan_transfers
from viewtide.sources.storage import broadcast_if_small, checkpointed, written

# Fixed size of a row, excluding its text.
ROW_OVERHEAD_BYTES = 8

# Byte offsets are accumulated within runs of this many rows, so no task sorts a whole shard.
_RUN_ROWS = 4096
_PLACEMENT_COLUMNS = ("shard", "slot")
_TRANSFER_SCHEMA = "shard int, target int, start bigint, end bigint"


def row_size(text: Column | str) -> Column:
    """Return the row size in bytes: the text's UTF-8 length (0 if null) plus a fixed overhead."""
    return coalesce(octet_length(text), lit(0)).cast("bigint") + ROW_OVERHEAD_BYTES


@dataclass(frozen=True)
class Shards:
    """A sharded table: its schema and a manifest of `file`, `shard`, `first_slot` and `n_rows`."""

    files: DataFrame
    schema: StructType

    @classmethod
    def adopt(cls, spark: SparkSession, path: str, num_shards: int) -> "Shards":
        """Assign the existing Parquet files under `path` to `num_shards` shards, round-robin."""
        df = spark.read.option("recursiveFileLookup", "true").parquet(path)
        file_index = row_number().over(Window.orderBy("file")) - 1
        files = _with_file_metadata(df).groupBy("file").agg(count("*").alias("n_rows"))
        assigned = files.withColumn("shard", file_index % num_shards)
        return cls(
            checkpointed(_with_first_slots(assigned, "file")),
            df.drop(*_PLACEMENT_COLUMNS).schema,
        )

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> "Shards":
        """Load the layout that `reshard` wrote to `path`."""
        schema_df = spark.read.parquet(f"{path}/columns")
        return cls(spark.read.parquet(f"{path}/files"), schema_df.schema)

    def where(self, condition: Column) -> "Shards":
        """Filter the layout to a subset of its files, such as those of one shard."""
        return Shards(self.files.where(condition), self.schema)

    def read(self) -> DataFrame:
        """Return all rows with their `shard` and `slot`, a gapless 0-based index in the shard."""
        return _read_with_placement(self).select("row.*", *_PLACEMENT_COLUMNS)


def reshard(
    old_shards: Shards,
    capacities: int | Sequence[int],
    output_dir: str,
    *,
    text_col: str = "text",
    cost: MoveCost = bytes_moved,
) -> Shards:
    """Write a new layout to `output_dir`, which must be a fresh directory, and return it.

    `capacities` is either the byte capacity of each new shard or a number of equal-sized shards.
    Rows are never split: each is assigned to the block containing its middle byte, so a block is
    within one row of its planned size. Rows in untouched files keep their slots.

    Rows are assigned by position, so nulls and duplicates are preserved. An empty table produces
    empty shards. Existing `shard` and `slot` columns are overwritten, and all others are kept.
    The file manifest is written last. After a failure, retry with a different directory.
    """
    spark = old_shards.files.sparkSession
    size = row_size(col("row")[text_col])
    row_sizes = written(
        _read_with_placement(old_shards).select(
            "file", *_PLACEMENT_COLUMNS, size.alias("size")
        )
    )
    shard_sizes = dict(row_sizes.groupBy("shard").agg(F.sum("size")).collect())
    if isinstance(capacities, int):
        capacities = [
            -(-sum(shard_sizes.values()) // capacities) for _ in range(capacities)
        ]
    blocks = written(
        _to_slot_ranges(row_sizes, plan_transfers(shard_sizes, capacities, cost))
    )

    outgoing_blocks = blocks.where(col("target") != col("shard"))
    affected = Shards(
        checkpointed(old_shards.files.join(outgoing_blocks, "file", "left_semi")),
        old_shards.schema,
    )
    routes = broadcast_if_small(
        blocks.join(affected.files, "file", "left_semi").drop("shard")
    )
    routed_rows = _read_with_placement(affected).join(routes, "file")
    routed_rows = routed_rows.where(col("slot").between(col("first"), col("last")))
    sorted_rows = routed_rows.sortWithinPartitions("target", *_PLACEMENT_COLUMNS)
    output_rows = sorted_rows.select("row.*", col("target").alias("shard"))
    output_rows.write.partitionBy("shard").parquet(f"{output_dir}/rows")

    rewritten = _with_file_metadata(
        spark.read.schema(output_rows.schema).parquet(f"{output_dir}/rows")
    )
    new_files = rewritten.groupBy("file", "row.shard").agg(count("*").alias("n_rows"))
    unchanged_files = old_shards.files.join(
        affected.files.select("file"), "file", "left_anti"
    )
    manifest = unchanged_files.unionByName(new_files, allowMissingColumns=True)
    spark.createDataFrame([], old_shards.schema).write.parquet(f"{output_dir}/columns")
    manifest = _with_first_slots(manifest, asc_nulls_last("first_slot"), "file")
    manifest.write.parquet(f"{output_dir}/files")
    return Shards.open(spark, output_dir)


def _to_slot_ranges(row_sizes: DataFrame, transfers: list[Transfer]) -> DataFrame:
    """Convert byte ranges to slot ranges (`first` to `last`) per `file` and `target` shard."""
    rows = row_sizes.withColumn("run", floor(col("slot") / _RUN_ROWS))
    run_end_offset = F.sum(F.sum("size")).over(
        Window.partitionBy("shard").orderBy("run")
    )
    run_offsets = rows.groupBy("shard", "run").agg(
        (run_end_offset - F.sum("size")).alias("before_run")
    )
    end_offset_in_run = F.sum("size").over(
        Window.partitionBy("shard", "run").orderBy("slot")
    )
    midpoint = col("before_run") + end_offset_in_run - ceil(col("size") / 2)
    row_offsets = rows.join(run_offsets, ["shard", "run"]).withColumn(
        "middle", midpoint
    )

    # Safe to broadcast: the plan has only a few rows per shard, regardless of table size.
    plan = row_sizes.sparkSession.createDataFrame(transfers, _TRANSFER_SCHEMA)
    in_block = (col("middle") >= col("start")) & (col("middle") < col("end"))
    assigned = row_offsets.join(broadcast(plan), "shard").where(in_block)
    return assigned.groupBy("file", "shard", "target").agg(
        F.min("slot").alias("first"), F.max("slot").alias("last")
    )


def _read_with_placement(shards: Shards) -> DataFrame:
    """Read a layout's files, and return each `row` with its `file`, `shard` and `slot`."""
    paths = [unquote(row.file) for row in shards.files.select("file").collect()]
    df = shards.files.sparkSession.read.schema(shards.schema).parquet(*sorted(paths))
    joined = _with_file_metadata(df).join(broadcast_if_small(shards.files), "file")
    slot = col("first_slot") + col("row_index")
    return joined.select("row", "file", "shard", slot.alias("slot"))


def _with_file_metadata(df: DataFrame) -> DataFrame:
    metadata = df.metadataColumn("_metadata")
    return df.select(
        struct("*").alias("row"),
        metadata["file_path"].alias("file"),
        metadata["row_index"].alias("row_index"),
    )


def _with_first_slots(files: DataFrame, *order_by: Column | str) -> DataFrame:
    cumulative_rows = F.sum("n_rows").over(
        Window.partitionBy("shard").orderBy(*order_by)
    )
    return files.select(
        "file", "shard", (cumulative_rows - col("n_rows")).alias("first_slot"), "n_rows"
    )
