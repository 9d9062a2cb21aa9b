"""Removal of boilerplate lines that repeat across a host's pages.

Only built-in Spark functions are used, and counting shuffles line hashes rather than text. A host's
boilerplate list does not grow with its page count: it has at most 1 / `max_ratio` times as many
lines as the average page. The lists are broadcast when small enough, which avoids shuffling text.
Otherwise the pages of large hosts are salted to spread them across tasks.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    array_size,
    btrim,
    coalesce,
    col,
    collect_list,
    count,
    exists,
    explode_outer,
    get,
    lit,
    sort_array,
    split,
    transform,
    when,
    xxhash64,
)

from viewtide.llm.columns import binary_search_floor, get_unused_column_name
from viewtide.llm.lookups import join_lookup
from viewtide.sources.storage import broadcast_if_small, checkpointed

_TRIM_CHARS = " \t\r"


def drop_boilerplate_lines(
    pages: DataFrame,
    *,
    host_col: str = "source",
    text_col: str = "text",
    max_ratio: float = 0.01,
    min_pages: int = 5,
    copies_count_once: bool = False,
) -> DataFrame:
    """Remove lines that appear on more than `max_ratio` of a host's pages.

    A line must also appear on at least `min_pages` pages, so small hosts do not lose all their
    text. Lines are trimmed and counted once per page, and every occurrence of a boilerplate line on
    that host is removed. Blank lines and lines exactly at the threshold are kept. The remaining
    lines keep their original order and content.

    A page with enough duplicates loses all its lines. With `copies_count_once`, a host's pages with
    the same lines count as one, leaving them to be handled by document deduplication.

    Each row is one page, and no rows are dropped, even duplicates or pages that end up empty. Null
    texts stay null, and pages with a null host are unchanged. The result has the input columns plus
    `n_dropped`, the number of lines removed, which replaces any existing column of that name.
    """
    if max_ratio <= 0:
        raise ValueError("max_ratio must be above 0")
    host = col(host_col)
    text = col(text_col).cast("string")
    lines = split(text, "\n")
    line_hashes = array_distinct(array_compact(transform(lines, _hash_line)))
    hashed_pages = pages.where(host.isNotNull()).select(
        host.alias("host"), line_hashes.alias("keys")
    )
    if copies_count_once:
        hashed_pages = hashed_pages.distinct()

    join_key_col, boilerplate_col, retained_col = (
        get_unused_column_name(pages, name) for name in ("site", "unwanted", "kept")
    )
    boilerplate_lookup = _find_boilerplate_keys(
        hashed_pages, max_ratio, min_pages
    ).toDF(join_key_col, boilerplate_col)
    retained_lines = F.filter(
        lines,
        lambda line: ~_sorted_array_contains(col(boilerplate_col), _hash_line(line)),
    )
    joined = join_lookup(pages, host, boilerplate_lookup)
    filtered = joined.withColumn(
        retained_col, when(col(boilerplate_col).isNotNull(), retained_lines)
    )
    output_columns = {
        text_col: coalesce(array_join(retained_col, "\n"), text),
        "n_dropped": coalesce(
            array_size(lines) - array_size(retained_col), lit(0)
        ).cast("bigint"),
    }
    return filtered.withColumns(output_columns).drop(boilerplate_col, retained_col)


def _find_boilerplate_keys(
    pages: DataFrame, max_ratio: float, min_pages: int
) -> DataFrame:
    """Return each `host` with its boilerplate line hashes, sorted in ascending order."""
    host_totals = pages.groupBy("host").agg(count("*").alias("host_pages"))
    # An inner explode would make Spark add a filter for empty pages, which splits each text again.
    lines = pages.select("host", explode_outer("keys").alias("key")).dropna()
    line_counts = lines.groupBy("host", "key").agg(count("*").alias("pages"))
    candidates = line_counts.where(col("pages") >= min_pages).join(
        broadcast_if_small(host_totals), "host"
    )
    # Checkpoint first: Spark would not split a skewed join directly followed by a groupBy on host.
    boilerplate = checkpointed(
        candidates.where(col("pages") / col("host_pages") > max_ratio)
    )
    return boilerplate.groupBy("host").agg(sort_array(collect_list("key")))


def _hash_line(line: Column) -> Column:
    """Return the hash of the trimmed line, or null if the line is blank."""
    trimmed = btrim(line, lit(_TRIM_CHARS))
    return when(trimmed != "", xxhash64(trimmed))


def _sorted_array_contains(sorted_array: Column, key: Column) -> Column:
    """Test membership with a binary search to keep long pages cheap.

    The key is wrapped in an array so that it is evaluated only once.
    """
    return exists(
        array_compact(array(key)),
        lambda value: get(sorted_array, binary_search_floor(sorted_array, value))
        == value,
    )
