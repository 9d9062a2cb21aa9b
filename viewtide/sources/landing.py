"""The landing directory: gzip Parquet files partitioned by local date and poll.

    year=2024/month=3/day=5/poll=2024-03-05_07-00-09_1709643609250000/part-....gz.parquet

The poll partition value ends in epoch microseconds, because local time alone is ambiguous when
daylight saving time ends.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    current_timestamp,
    floor,
    format_string,
    month,
    substring,
    translate,
    unix_micros,
    year,
)

from viewtide.functions.instants import LOCAL_TIMEZONE, to_local_time
from viewtide.operators.pages import (
    flatten_pages,
    to_snapshot_rows,
    join_snapshot_pages,
)
from viewtide.sources.storage import broadcast_if_small, list_names, list_visible_names

# Write each poll in chunks of this many pages to distribute large polls across tasks.
PAGES_PER_FILE = 2000

LANDED_PAGE_KEY = ["timestamp", "page_no"]

_GLOB_METACHARACTERS = re.compile(r"[\\*\[\]{},]")


def landing_key(timestamp: Column | str, zone: str = LOCAL_TIMEZONE) -> Column:
    """Build a poll's key from its local date and time, such as '2024/3/5/2024-03-05_07-00-09'."""
    return concat_ws(
        "/",
        *_date_partition_columns(timestamp, zone).values(),
        _format_local_timestamp(timestamp, zone),
    )


@dataclass(frozen=True)
class LandingFolder:
    """Writes polls under `path` and checks which ones have landed.

    Every row stores its poll's row count in `poll_rows`. A poll has landed only if that many
    rows can be read, so a partial write is never treated as complete.
    """

    path: str
    zone: str = LOCAL_TIMEZONE

    def landed_polls(self, polls: DataFrame) -> DataFrame:
        """Return `poll_ts` and `landed_rows` for fully landed polls on the dates in `polls`.

        Only those date partitions are listed, regardless of the size of the history.
        """
        spark = polls.sparkSession
        date_cols = _date_partition_columns("poll_ts", self.zone).values()
        days = (
            polls.select(format_string("year=%d/month=%d/day=%d", *date_cols))
            .distinct()
            .collect()
        )
        partition_paths = [f"{self.path}/{day}" for (day,) in days]
        reader = spark.read.schema("timestamp timestamp, poll_rows bigint")
        reader = reader.options(recursiveFileLookup=True, ignoreCorruptFiles=True)
        return (
            reader.parquet(
                *(path for path in partition_paths if list_names(spark, path))
            )
            .groupBy(col("timestamp").alias("poll_ts"), "poll_rows")
            .agg(count("*").alias("landed_rows"))
            .where(col("landed_rows") == col("poll_rows"))
            .drop("poll_rows")
        )

    def not_landed(self, df: DataFrame) -> DataFrame:
        """Return the rows whose `poll_ts` does not match a landed poll."""
        if not list_names(df.sparkSession, self.path):
            return df
        return df.join(
            broadcast_if_small(self.landed_polls(df)), "poll_ts", "left_anti"
        )

    def write(self, pages: DataFrame, polls: DataFrame) -> None:
        """Write the records of complete polls, given the resolved page chains in `polls`.

        Spark writes to a hidden staging directory, then renames each poll's partition to replace
        any earlier attempt. `landed_at` records the write time. No page is split across files.
        """
        poll_sizes = polls.where(col("records") > 0).select(
            "poll_ts", "pages", col("records").alias("poll_rows")
        )
        poll_key = concat_ws(
            "_", _format_local_timestamp("poll_ts", self.zone), unix_micros("poll_ts")
        )
        partition_cols = {
            **_date_partition_columns("poll_ts", self.zone),
            "poll": poll_key,
        }
        partitioned_pages = (
            join_snapshot_pages(pages, broadcast_if_small(poll_sizes))
            .withColumns(partition_cols)
            .repartition("poll_ts", floor(col("page_no") / PAGES_PER_FILE))
        )
        snapshots = to_snapshot_rows(flatten_pages(partitioned_pages)).withColumn(
            "landed_at", current_timestamp()
        )
        writer = snapshots.write.options(
            partitionOverwriteMode="dynamic", maxRecordsPerFile=0
        )
        writer.parquet(
            self.path,
            mode="overwrite",
            partitionBy=list(partition_cols),
            compression="gzip",
        )


def get_ingested_pages(ingested_df: DataFrame) -> DataFrame:
    """Materialize the distinct page keys of ingested rows as a lookup for reuse across joins."""
    # Unlike `dropna`, this filter is pushed down to Parquet, pruning row groups with no page key.
    keyed_df = ingested_df.where(
        col("timestamp").isNotNull() & col("page_no").isNotNull()
    )
    return broadcast_if_small(keyed_df.select(*LANDED_PAGE_KEY).distinct())


def drop_ingested_pages(landed_df: DataFrame, ingested_pages: DataFrame) -> DataFrame:
    """Drop landed rows whose page is in `ingested_pages`, as returned by `get_ingested_pages`.

    A corrupt poll is rewritten under new file names, so a page may be read twice. Rows are not
    deduplicated by value, since duplicates must be counted. Rows with no page key are always kept.
    """
    return landed_df.join(ingested_pages, LANDED_PAGE_KEY, "left_anti")


def build_landing_glob(spark: SparkSession, landing_dir: str, start_date: date) -> str:
    """Return a glob for the landing directory that prunes partitions before `start_date` (UTC).

    Only the cutoff year and month are traversed. Paths outside date partitions are included.
    """
    # In any time zone, a poll's local date is at most one day behind its UTC date.
    cutoff = start_date - timedelta(days=1)

    def iter_recent_paths(prefix: str, levels: list[str]) -> Iterator[str]:
        level, *remaining_levels = levels
        for name in sorted(list_visible_names(spark, f"{landing_dir}/{prefix}")):
            partition_match = re.fullmatch(rf"{level}=(\d+)", name)
            age = (
                getattr(cutoff, level) - int(partition_match[1])
                if partition_match
                else -1
            )
            if age == 0 and remaining_levels:
                yield from iter_recent_paths(f"{prefix}{name}/", remaining_levels)
            elif age <= 0:
                yield prefix + _GLOB_METACHARACTERS.sub("?", name)

    if not any(name.startswith("year=") for name in list_names(spark, landing_dir)):
        return landing_dir
    # Include the cutoff partition even if it does not exist, so the glob is never empty.
    cutoff_partition = f"year={cutoff.year}/month={cutoff.month}/day={cutoff.day}"
    paths = {cutoff_partition, *iter_recent_paths("", ["year", "month", "day"])}
    return f"{landing_dir}/{{{','.join(sorted(paths))}}}"


def _date_partition_columns(timestamp: Column | str, zone: str) -> dict[str, Column]:
    local_time = to_local_time(timestamp, zone)
    return {
        "year": year(local_time),
        "month": month(local_time),
        "day": F.day(local_time),
    }


def _format_local_timestamp(timestamp: Column | str, zone: str) -> Column:
    truncated_timestamp = substring(
        to_local_time(timestamp, zone).cast("string"), 1, 19
    )
    return translate(truncated_timestamp, " :", "_-")
