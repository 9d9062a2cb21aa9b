"""Utilities for running Python on executors over size-bounded Arrow slices."""

import io
import threading
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from importlib.resources import files
from importlib.resources.abc import Traversable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DataType, StructField, StructType

from viewtide.sources.storage import create_scratch_dir, write_bytes

SLICE_BYTES = 4 * 1024 * 1024
SLICE_ROWS = 4096

_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_LIBRARY_ARCHIVE = "viewtide.zip"
_distribution_lock = threading.Lock()


def with_computed_columns(
    df: DataFrame,
    inputs: Sequence[str],
    outputs: Mapping[str, str],
    compute: Callable[..., Sequence[pa.Array | np.ndarray]],
    *,
    keep_inputs: bool = True,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Add or replace the columns in `outputs`, a mapping of column names to DDL types.

    `compute` takes one Arrow array per input column and returns one array per output.
    """
    column_names = [name.lower() for name in df.columns]
    input_indices = [column_names.index(name.lower()) for name in inputs]
    dropped_names = {
        name.lower() for name in (outputs if keep_inputs else [*outputs, *inputs])
    }
    passthrough_indices = [
        index for index, name in enumerate(column_names) if name not in dropped_names
    ]
    output_fields = [
        StructField(name, DataType.fromDDL(ddl_type))
        for name, ddl_type in outputs.items()
    ]
    schema = StructType(
        [*(df.schema[index] for index in passthrough_indices), *output_fields]
    )

    def process(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, input_indices, slice_bytes):
            output_arrays = compute(*batch.select(input_indices).columns)
            yield pa.record_batch(
                [*batch.select(passthrough_indices).columns, *output_arrays],
                names=schema.names,
            )

    # Use positional column names because `mapInArrow` fails on names that contain dots.
    return map_batches(
        df.toDF(*(f"_{index}" for index in range(len(column_names)))), process, schema
    )


def map_batches(
    df: DataFrame,
    process: Callable[[Iterable[pa.RecordBatch]], Iterable[pa.RecordBatch]],
    schema: StructType | str,
) -> DataFrame:
    """Apply `mapInArrow` after ensuring that the executors can import this library.

    Arrow batches are capped at `SLICE_BYTES` unless the session sets its own limit. Spark's
    default is 16 times that, and both the JVM and Python hold several copies of a batch.
    """
    spark = df.sparkSession
    _distribute_library(spark)
    if spark.conf.get(_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_KEY, SLICE_BYTES)

    def process_and_release(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield from process(batches)
        # Workers are reused and would otherwise retain the peak memory of every operator they run.
        pa.default_memory_pool().release_unused()
        pa.system_memory_pool().release_unused()

    return df.mapInArrow(process_and_release, schema)


def slice_batches(
    batches: Iterable[pa.RecordBatch], columns: Sequence[int | str], max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices whose `columns` fit in `max_bytes`; a single row may exceed it."""
    for batch in batches:
        byte_offsets = counts_to_offsets(
            sum(_get_byte_sizes(batch.column(column)) for column in columns)
        )
        start = 0
        while start < batch.num_rows:
            rows_within_limit = (
                np.searchsorted(byte_offsets, byte_offsets[start] + max_bytes, "right")
                - 1
                - start
            )
            num_rows = int(np.clip(rows_within_limit, 1, SLICE_ROWS))
            yield batch.slice(start, num_rows)
            start += num_rows


def counts_to_offsets(counts: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert group sizes to start offsets, followed by the end offset of the last group."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def positions_within_groups(counts: np.ndarray) -> np.ndarray:
    """Return each element's index within its group: sizes 2 and 3 give 0, 1, 0, 1, 2."""
    offsets = counts_to_offsets(counts)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], counts)


def to_list_array(values: pa.Array | np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_utf8_values(texts: pa.Array) -> list[bytes]:
    """Return each text as UTF-8 bytes, treating nulls as empty strings."""
    return texts.cast(pa.large_binary()).fill_null(b"").to_pylist()


def to_utf8_buffer(
    texts: pa.Array, ending: bytes = b""
) -> tuple[np.ndarray, np.ndarray]:
    """Return a UTF-8 buffer of all texts, each terminated by `ending`, and their byte offsets."""
    binary_type = pa.large_binary()
    terminated = pc.binary_join_element_wise(
        texts.cast(binary_type).fill_null(b""),
        pa.scalar(ending, binary_type),
        pa.scalar(b"", binary_type),
    )
    offsets = counts_to_offsets(_get_byte_sizes(terminated))
    return np.frombuffer(terminated.buffers()[2] or b"", np.uint8, offsets[-1]), offsets


def _get_byte_sizes(values: pa.Array) -> np.ndarray:
    """Return the byte size of each value. Supports strings, integers and lists of either."""
    if pa.types.is_list(values.type):
        counts = pc.list_value_length(values).fill_null(0).to_numpy()
        return np.diff(
            counts_to_offsets(_get_byte_sizes(values.flatten()))[
                counts_to_offsets(counts)
            ]
        )
    if pa.types.is_integer(values.type):
        return np.full(len(values), values.type.byte_width)
    return pc.binary_length(values.cast(pa.large_binary())).fill_null(0).to_numpy()


def _distribute_library(spark: SparkSession) -> None:
    """Ship the library's source to the executors, unless the application already has."""
    sc = spark.sparkContext
    with _distribution_lock:
        if any(file.endswith(f"/{_LIBRARY_ARCHIVE}") for file in sc.listFiles):
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for name, source in _iter_source_files(files("viewtide"), "viewtide"):
                archive.writestr(name, source)
        archive_path = f"{create_scratch_dir(spark)}/{_LIBRARY_ARCHIVE}"
        write_bytes(spark, archive_path, buffer.getvalue())
        sc.addPyFile(archive_path)


def _iter_source_files(
    directory: Traversable, prefix: str
) -> Iterator[tuple[str, bytes]]:
    for entry in directory.iterdir():
        if entry.is_dir():
            yield from _iter_source_files(entry, f"{prefix}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{prefix}/{entry.name}", entry.read_bytes()
