"""String expressions for IDs, tags and titles."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    lit,
    lower,
    regexp_extract_all,
    transform,
    trim,
)


def is_non_empty(column: str) -> Column:
    """Return whether a string column is neither null nor empty. The result is never null."""
    return col(column).isNotNull() & (col(column) != "")


def tokenize_words(text: Column | str) -> Column:
    """Split text into lowercase tokens of Unicode letters and digits, keeping duplicates."""
    return regexp_extract_all(lower(text), lit(r"[\p{L}\p{N}]+"), 0)


def normalize_tags(tags: Column | str) -> Column:
    """Trim, lowercase and deduplicate an array of tags, dropping null and empty values."""
    normalized_tags = transform(tags, lambda tag: lower(trim(tag)))
    return array_distinct(F.filter(normalized_tags, lambda tag: tag != ""))
