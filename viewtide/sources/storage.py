"""Shared file system helpers: scratch directories, reliable checkpoints and file operations."""

import atexit
import shutil
import tempfile
import uuid
from contextlib import closing

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, octet_length, struct

BROADCAST_LIMIT_BYTES = 32 * 1024 * 1024
_BYTES_PER_FIELD = 16

MAX_OPEN_FILES = 32
ROW_GROUP_BYTES = 16 * 1024 * 1024
_MAX_OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"


def get_shared_dir(spark: SparkSession) -> str:
    """Return the folder named in `spark.checkpoint.dir`, which every executor can reach.

    Only a local session may leave the setting out; it then gets a temporary folder until it exits.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if shared_dir is None:
        if sc.master.partition("[")[0] != "local":
            raise ValueError(
                "Set spark.checkpoint.dir to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="viewtide-")
        atexit.register(shutil.rmtree, shared_dir, ignore_errors=True)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir


def create_scratch_dir(spark: SparkSession) -> str:
    """Create a directory on the shared file system that is deleted when the application exits."""
    scratch_dir = f"{get_shared_dir(spark).rstrip('/')}/viewtide-{uuid.uuid4().hex}"
    file_system, path = _get_filesystem_and_path(spark, scratch_dir)
    file_system.mkdirs(path)
    file_system.deleteOnExit(path)
    return scratch_dir


def checkpointed(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to the shared directory so it survives executor loss."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def written(rows: DataFrame) -> DataFrame:
    """Write a DataFrame to a scratch table and read it back, for iterative self-joins.

    A checkpoint inherits its plan's size estimate, which each self-join squares until query
    planning stalls on the arithmetic. A table's size estimate comes from its files instead.
    """
    spark = rows.sparkSession
    scratch_path = f"{create_scratch_dir(spark)}/rows"
    rows.write.parquet(scratch_path)
    return spark.read.schema(rows.schema).parquet(scratch_path)


def enable_concurrent_writers(spark: SparkSession) -> dict[str, int]:
    """Enable concurrent partition writers within each task and return the writer options to use.

    By default a task buffers all its rows uncompressed to sort them by partition. With concurrent
    writers it buffers one compressed row group per open file, and sorts only the rows remaining
    after it reaches `MAX_OPEN_FILES`. A limit already set on the session is preserved.

    The setting is never restored: Spark reads it during both planning and execution, so
    resetting it would fail any write that another thread has just planned.
    """
    if spark.conf.get(_MAX_OPEN_FILES_SETTING, None) is None:
        spark.conf.set(_MAX_OPEN_FILES_SETTING, MAX_OPEN_FILES)
    return {"parquet.block.size": ROW_GROUP_BYTES}


def broadcast_if_small(
    rows: DataFrame, limit_bytes: int = BROADCAST_LIMIT_BYTES
) -> DataFrame:
    """Materialize a lookup table and add a broadcast hint if it fits within `limit_bytes`.

    Spark cannot predict the size of an aggregate, so it shuffles the other side of the join
    before the size is known. Measuring first avoids that shuffle. A table over the limit uses a
    shuffle join, where adaptive query execution handles skewed keys.
    """
    lookup_df = checkpointed(rows)
    return broadcast(lookup_df) if fits_broadcast(lookup_df, limit_bytes) else lookup_df


def fits_broadcast(rows: DataFrame, limit_bytes: int = BROADCAST_LIMIT_BYTES) -> bool:
    """Return whether a table fits in `limit_bytes`, estimating size by casting rows to strings."""
    row_string = struct(*rows.columns).cast("string")
    row_bytes = octet_length(row_string) + _BYTES_PER_FIELD * len(rows.columns)
    return (rows.select(F.sum(row_bytes)).first()[0] or 0) <= limit_bytes


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the names of a directory's direct children, or an empty list if it does not exist."""
    file_system, path = _get_filesystem_and_path(spark, folder)
    if not file_system.exists(path):
        return []
    return [entry.getPath().getName() for entry in file_system.listStatus(path)]


def list_visible_names(spark: SparkSession, folder: str) -> set[str]:
    """Return the names in a directory, excluding hidden entries that Spark readers ignore."""
    return {
        name for name in list_names(spark, folder) if not name.startswith(("_", "."))
    }


def make_folder(spark: SparkSession, folder: str) -> None:
    """Create a directory and its parents if they do not exist."""
    file_system, path = _get_filesystem_and_path(spark, folder)
    file_system.mkdirs(path)


def make_marker(spark: SparkSession, file: str) -> None:
    """Create an empty marker file if it does not exist."""
    file_system, path = _get_filesystem_and_path(spark, file)
    file_system.createNewFile(path)


def write_bytes(spark: SparkSession, file: str, content: bytes) -> None:
    """Write a small file, failing if it already exists."""
    file_system, path = _get_filesystem_and_path(spark, file)
    with closing(file_system.create(path, False)) as stream:
        stream.write(content)


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified path, including its scheme, in the form Spark uses for files."""
    file_system, path = _get_filesystem_and_path(spark, location)
    return file_system.makeQualified(path).toString()


def _get_filesystem_and_path(
    spark: SparkSession, location: str
) -> tuple[JavaObject, JavaObject]:
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
