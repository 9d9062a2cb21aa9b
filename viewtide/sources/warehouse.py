"""A warehouse of Parquet tables stored under one root directory."""

from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from viewtide.schemas import Columns, to_ddl
from viewtide.sources import storage

POLL_DATE = {"poll_date": "date"}

_OUTDATED = "_outdated_"
_VERSION = "version"


@dataclass(frozen=True, eq=False)
class Table:
    """The directory name, data columns and partition columns of a stored table.

    A `versioned` table is written to a new directory on each overwrite and read from the latest
    committed version. Readers never see partial writes, and in-flight reads are unaffected.
    """

    name: str
    columns: Columns
    partitions: Columns | None = None
    versioned: bool = False

    @property
    def partition_names(self) -> list[str]:
        """The partition columns, outermost first."""
        return list(self.partitions or ())

    @property
    def all_columns(self) -> Columns:
        """The data columns, followed by the partition columns."""
        return {**self.columns, **(self.partitions or {})}


class Warehouse:
    """Reads and writes tables, each in its own directory under `root`.

    `root` defaults to a scratch directory that is deleted when the application exits. Concurrent
    writes to the same table are not supported.
    """

    def __init__(self, spark: SparkSession, root: str | None = None) -> None:
        self.spark = spark
        self.root = str(root or storage.create_scratch_dir(spark)).rstrip("/")

    @property
    def landing_dir(self) -> str:
        """The default landing directory, for callers that do not have their own."""
        return f"{self.root}/landing"

    def path(self, table: Table) -> str:
        """Return the table's directory path."""
        return f"{self.root}/{table.name}"

    def create(self, *tables: Table) -> None:
        """Create table directories so the tables read as empty before their first write."""
        for table in tables:
            storage.make_folder(self.spark, self.path(table))

    def has_data(self, table: Table) -> bool:
        """Return whether any data file or partition has been written to the table."""
        return bool(storage.list_visible_names(self.spark, self.path(table)))

    def is_stream_sink(self, table: Table) -> bool:
        """Return whether the table is a streaming file sink with a `_spark_metadata` log."""
        return "_spark_metadata" in storage.list_names(self.spark, self.path(table))

    def read(self, table: Table) -> DataFrame:
        """Read the current contents of the table."""
        if not table.versioned:
            df = self.spark.read.schema(to_ddl(table.all_columns)).parquet(
                self.path(table)
            )
            outdated_dates = self._outdated_dates(table)
            return (
                df.where(~col("poll_date").isin(outdated_dates))
                if outdated_dates
                else df
            )
        versions = self.published(table, _VERSION)
        if not versions:
            raise FileNotFoundError(f"{self.path(table)} has no complete version yet")
        return self.read_published(table, _VERSION, versions[-1:])

    def read_last_date(self, table: Table) -> DataFrame:
        """Read the latest non-empty `poll_date` partition, located by directory name."""
        df = self.read(table)
        for dir_name in sorted(
            storage.list_visible_names(self.spark, self.path(table)), reverse=True
        ):
            partition_df = df.where(
                col("poll_date") == lit(dir_name.split("=")[1]).try_cast("date")
            )
            if not partition_df.isEmpty():
                return partition_df
        return df.limit(0)

    def read_appended(self, table: Table) -> DataFrame:
        """Read an append-only table as a stream that yields each row once."""
        return self.spark.readStream.schema(to_ddl(table.all_columns)).parquet(
            self.path(table)
        )

    def replace(self, table: Table, df: DataFrame) -> None:
        """Overwrite the entire table."""
        if table.versioned:
            self.publish(
                table, _VERSION, max(self.published(table, _VERSION), default=0) + 1, df
            )
        else:
            self._overwrite(table, df, "static")

    def replace_partitions(self, table: Table, df: DataFrame) -> None:
        """Overwrite only the partitions present in `df` (dynamic partition overwrite).

        Rebalancing produces fewer, evenly sized files and splits large partitions across tasks.
        """
        options = storage.enable_concurrent_writers(df.sparkSession)
        self._overwrite(
            table, df.hint("rebalance", *table.partition_names), "dynamic", **options
        )

    def replace_dates(self, table: Table, df: DataFrame, dates: Iterable[date]) -> None:
        """Overwrite the given `poll_date` partitions, including those with no rows in `df`.

        Partitions with no new rows get a tombstone marker, so `read` skips their outdated files.
        """
        old_files = {day: self._files_on(table, day) for day in dates}
        self.replace_partitions(table, df)
        for day, files in old_files.items():
            if files and files & self._files_on(table, day):
                storage.make_marker(
                    self.spark, f"{self.path(table)}/{_OUTDATED}{day}_{min(files)}"
                )

    def publish(self, table: Table, kind: str, commit_id: int, df: DataFrame) -> None:
        """Write `df` to the table's `<kind>=<commit_id>` directory, then add a commit marker."""
        self._write_folder(table, f"{kind}={commit_id}", df)
        storage.make_marker(
            self.spark, f"{self.path(table)}/_complete_{kind}_{commit_id}"
        )

    def published(self, table: Table, kind: str) -> list[int]:
        """Return the table's commit IDs of the given kind, in ascending order."""
        markers = (
            name.rpartition("_")
            for name in storage.list_names(self.spark, self.path(table))
        )
        return sorted(
            int(commit_id)
            for prefix, _, commit_id in markers
            if prefix == f"_complete_{kind}"
        )

    def read_published(
        self, table: Table, kind: str, commit_ids: Iterable[int]
    ) -> DataFrame:
        """Read the table's directories for the given kind and commit IDs."""
        paths = (f"{self.path(table)}/{kind}={commit_id}" for commit_id in commit_ids)
        return self.spark.read.schema(to_ddl(table.columns)).parquet(*paths)

    def register(self, *tables: Table) -> None:
        """Register each table's current contents as a temporary view of the same name."""
        for table in tables:
            self.read(table).createOrReplaceTempView(table.name)

    def _overwrite(
        self, table: Table, df: DataFrame, mode: str, **options: int
    ) -> None:
        writer = df.select(*table.all_columns).write
        writer = writer.options(partitionOverwriteMode=mode, **options)
        writer.parquet(
            self.path(table), mode="overwrite", partitionBy=table.partition_names
        )

    def _write_folder(self, table: Table, dir_name: str, df: DataFrame) -> None:
        df.select(*table.columns).write.parquet(
            f"{self.path(table)}/{dir_name}", mode="overwrite"
        )

    def _files_on(self, table: Table, day: date | str) -> set[str]:
        return storage.list_visible_names(
            self.spark, f"{self.path(table)}/poll_date={day}"
        )

    def _outdated_dates(self, table: Table) -> list[date]:
        """Return tombstoned dates. Each marker names a data file, so it expires on overwrite."""
        names = storage.list_names(self.spark, self.path(table))
        markers = (
            name.split("_", 3)[2:] for name in names if name.startswith(_OUTDATED)
        )
        days = (day for day, file in markers if file in self._files_on(table, day))
        return list(map(date.fromisoformat, days))
