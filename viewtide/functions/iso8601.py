"""Parse and validate ISO 8601 strings: a date with optional time, fractional seconds and offset.

A plain cast would accept '2024' and '10:30', and would interpret strings without an offset in the
session time zone rather than UTC. Validation runs on every scan of landing data, and nearly all
values look like '2024-03-08T15:30:45Z', so that canonical format has a fast path.
"""

from pyspark.sql import Column
from pyspark.sql.functions import expr

_CANONICAL_PATTERN = r"^\d\d\d\d-\d\d-\d\dT(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\dZ\z"
_GENERAL_PATTERN = (
    r"^\p{IsWhite_Space}*"
    r"(\d{4}-\d\d-\d\d(?![Z+-])(?:[T ]\d\d(?::\d\d(?::\d\d(?:[.,]\d+)?)?)?)?)"
    r"(Z|[+-]\d\d(?::?\d\d)?)?"
    r"\p{IsWhite_Space}*\z"
)


def is_valid_timestamp(column: str) -> Column:
    """Return whether a string column holds a valid timestamp. This is cheaper than parsing it."""
    canonical_sql = f"try_cast(`{column}` AS date) IS NOT NULL"
    return _branch_on_format(
        column, canonical_sql, f"{_build_general_parse_sql(column)} IS NOT NULL"
    )


def parse_timestamp(column: str) -> Column:
    """Parse a string column as a timestamp, returning null for invalid values."""
    return _branch_on_format(
        column, f"try_cast(`{column}` AS timestamp)", _build_general_parse_sql(column)
    )


def _branch_on_format(column: str, canonical_sql: str, fallback_sql: str) -> Column:
    return expr(
        f"if(`{column}` RLIKE r'{_CANONICAL_PATTERN}', {canonical_sql}, {fallback_sql})"
    )


def _build_general_parse_sql(column: str) -> str:
    """Build SQL that normalizes a value to a full time with an explicit offset, then casts it."""
    datetime_sql, offset_sql = (
        f"regexp_extract(`{column}`, r'{_GENERAL_PATTERN}', {group})"
        for group in (1, 2)
    )
    normalized_sql = (
        f"string(try_cast(replace({datetime_sql}, ',', '.') AS timestamp_ntz))"
    )
    return f"try_cast(concat({normalized_sql}, ' UTC', replace({offset_sql}, 'Z')) AS timestamp)"
