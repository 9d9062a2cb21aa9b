"""Column expressions shared by several operators."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_size,
    call_function,
    coalesce,
    floor,
    get,
    lit,
    log2,
    lower,
    nullif,
    regexp_extract,
    sequence,
    sha2,
    shiftrightunsigned,
    unhex,
    when,
    xxhash64,
)

_URL_HOST_PATTERN = (
    r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#]*@)?(\[[^\]]*\]|[^/?#:\s]*)"
)


def text_digest(text: Column | str) -> Column:
    """Return a SHA-256 digest for use as a join or grouping key. Null hashes as an empty string."""
    return unhex(sha2(coalesce(text, lit("")), 256))


def hash_to_unit_interval(*values: Column | str) -> Column:
    """Hash values to a pseudorandom number in [0, 1) that is deterministic across task retries."""
    return shiftrightunsigned(xxhash64(*values), 11) / float(2**53)


def url_host(url: Column | str) -> Column:
    """Return the lowercase host of a URL, or null if it has none."""
    return nullif(lower(regexp_extract(url, _URL_HOST_PATTERN, 1)), lit(""))


def binary_search_floor(sorted_array: Column, value: Column) -> Column:
    """Binary search an ascending array for the index of the last element <= `value` (0 if none)."""

    def advance(index: Column, exponent: Column) -> Column:
        candidate = index + call_function("shiftleft", lit(1), exponent)
        return when(get(sorted_array, candidate) <= value, candidate).otherwise(index)

    exponents = sequence(floor(log2(array_size(sorted_array))).cast("int"), lit(0))
    return aggregate(exponents, lit(0), advance)


def get_unused_column_name(df: DataFrame, candidate: str) -> str:
    """Return a temporary column name that does not collide with any column in `df`."""
    existing_names = {name.lower() for name in df.columns}
    while candidate in existing_names:
        candidate = f"_{candidate}"
    return candidate
