"""Helpers for building test tables and comparing Spark output with expected results."""

import math
from collections.abc import Callable, Hashable, Iterable, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from viewtide import schemas
from viewtide.sources.datasets import INPUT_TABLES

ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<string>": pa.list_(pa.string()),
    "map<string,string>": pa.map_(pa.string(), pa.string()),
}


def parse_utc(text: str) -> datetime:
    """Parse an ISO 8601 timestamp as UTC."""
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def make_snapshot(**overrides: object) -> dict:
    """Return a valid snapshot row, with the given values overriding the defaults."""
    defaults = {
        "stream_id": "s1",
        "user_id": "u1",
        "user_name": "Ann",
        "game_id": "g1",
        "game_name": "Chess",
        "viewer_count": 10,
        "started_at": "2024-01-20T00:00:00Z",
        "language": "en",
        "timestamp": parse_utc("2024-03-12 23:30"),
        "landed_at": parse_utc("2024-03-12 23:35"),
    }
    return defaults | overrides


def make_arrow_table(rows: Iterable[Mapping], columns: schemas.Columns) -> pa.Table:
    """Build an Arrow table with the given schema. Missing values are null."""
    schema = pa.schema(
        {name: ARROW_TYPES[data_type] for name, data_type in columns.items()}
    )
    return pa.Table.from_pylist(list(rows), schema)


def make_df(
    spark: SparkSession,
    rows: Iterable[Mapping],
    columns: schemas.Columns = schemas.SNAPSHOT,
) -> DataFrame:
    """Build a DataFrame with the given schema."""
    return spark.createDataFrame(make_arrow_table(rows, columns))


def write_parquet_file(
    path: Path, rows: Iterable[Mapping], columns: schemas.Columns = schemas.SNAPSHOT
) -> None:
    """Write rows to a single Parquet file, creating parent directories as needed."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(rows, columns), path)


def write_dataset(
    data_dir: Path, tables: Mapping[str, list[dict]], part: int = 0
) -> str:
    """Write one part file per input table. Tables with no rows given get an empty file."""
    for name, columns in INPUT_TABLES.items():
        write_parquet_file(
            data_dir / f"{name}.parquet" / f"{part}.parquet",
            tables.get(name, []),
            columns,
        )
    return str(data_dir)


def run_sql(data_dir: str, query: str) -> pa.Table:
    """Run a query in DuckDB with the dataset's tables registered as views."""
    with duckdb.connect() as connection:
        connection.sql("SET TimeZone = 'UTC'")
        for name in INPUT_TABLES:
            table_path = Path(data_dir, f"{name}.parquet")
            file_pattern = (
                table_path / "*.parquet" if table_path.is_dir() else table_path
            )
            connection.read_parquet(str(file_pattern)).create_view(name)
        return connection.sql(query).to_arrow_table()


def collect_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as tuples, preserving order and casting timestamps to UTC."""
    table = _cast_timestamps_to_utc(result)
    return list(zip(*(column.to_pylist() for column in table.columns), strict=True))


def collect_sorted_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows sorted by all columns except doubles, with nulls last."""

    def sort_key(value: object) -> tuple:
        return (value is None, repr(value) if isinstance(value, list) else value)

    table = _cast_timestamps_to_utc(result)
    sort_indices = [
        index
        for index, data_type in enumerate(table.schema.types)
        if data_type != pa.float64()
    ]
    return sorted(
        collect_rows(table),
        key=lambda row: [sort_key(row[index]) for index in sort_indices],
    )


def assert_same_table(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, types and rows match, ignoring row order and float rounding."""
    actual = _cast_timestamps_to_utc(actual)
    expected = _cast_timestamps_to_utc(expected)
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    for got, wanted in zip(
        collect_sorted_rows(actual), collect_sorted_rows(expected), strict=True
    ):
        assert all(map(_values_match, got, wanted)), f"{got} != {wanted}"


def run_selected_concurrently(
    request: pytest.FixtureRequest, param_name: str, job: Callable
) -> dict[Hashable, Future]:
    """Call `job` for each distinct value of `param_name` in the requesting module's selected tests.

    Jobs on small data leave most cores idle, so running them concurrently saves minutes.
    """
    tests = (test for test in request.session.items if test.module is request.module)
    param_sets = (test.callspec.params for test in tests if hasattr(test, "callspec"))
    values = dict.fromkeys(
        params[param_name] for params in param_sets if param_name in params
    )
    with ThreadPoolExecutor(6) as pool:
        return {value: pool.submit(job, value) for value in values}


def get_parquet_mtimes(directory: Path | str) -> dict[Path, int]:
    """Map each Parquet file under a directory to its modification time in nanoseconds."""
    return {
        path: path.stat().st_mtime_ns for path in Path(directory).rglob("*.parquet")
    }


def count_rows_written(directory: Path | str, job: Callable[[], object]) -> int:
    """Run a job and count the rows in new or modified Parquet files under a directory."""
    mtimes_before = get_parquet_mtimes(directory).items()
    job()
    return sum(
        pq.read_metadata(path).num_rows
        for path, _ in get_parquet_mtimes(directory).items() - mtimes_before
    )


def delete_last_commits(warehouse_root: Path | str) -> None:
    """Delete each stream's last commit to simulate a post-write crash and force a batch replay."""
    for commits_dir in Path(warehouse_root).glob("_progress/*/stream/commits"):
        last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
        (commits_dir / str(last_batch_id)).unlink()
        (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


def _cast_timestamps_to_utc(result: DataFrame | pa.Table) -> pa.Table:
    table = result.toArrow() if isinstance(result, DataFrame) else result
    utc_type = ARROW_TYPES["timestamp"]
    types = (
        utc_type if pa.types.is_timestamp(data_type) else data_type
        for data_type in table.schema.types
    )
    return table.cast(pa.schema(zip(table.column_names, types, strict=True)))


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted
