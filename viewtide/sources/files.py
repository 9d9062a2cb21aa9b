"""Batch and streaming Parquet readers with explicit schemas."""

from pyspark.sql import DataFrame, SparkSession

from viewtide.schemas import Columns, to_ddl


def read_files(spark: SparkSession, path: str, columns: Columns) -> DataFrame:
    """Recursively read all Parquet files at `path`."""
    return spark.read.schema(to_ddl(columns)).parquet(path, recursiveFileLookup=True)


def stream_files(
    spark: SparkSession, path: str, columns: Columns, files_per_batch: int | None = None
) -> DataFrame:
    """Read the Parquet files at `path` as a stream, processing each file once.

    `files_per_batch` splits a large backlog into micro-batches, so a failure only loses the
    progress of the current batch.
    """
    reader = spark.readStream.schema(to_ddl(columns))
    # By default Spark skips files more than a week older than the latest one. That could drop
    # late-arriving files, which keep their original modification time when moved in.
    reader = reader.options(recursiveFileLookup=True, maxFileAge="36500d")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)
