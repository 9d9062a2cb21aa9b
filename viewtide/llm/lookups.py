"""Join documents to a lookup table of any size, on a join key that may be skewed."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)
from pyspark.sql.types import NumericType, StringType

from viewtide.llm.columns import get_unused_column_name
from viewtide.sources import storage


def join_lookup(
    df: DataFrame, key: Column, lookup: DataFrame, how: str = "left"
) -> DataFrame:
    """Join `df` to a lookup table whose first column is a unique join key, and drop that column.

    A small lookup table is broadcast, so `df` is not shuffled. Otherwise hot keys, including null,
    are salted in proportion to their row counts, regardless of the session's AQE settings. Only
    lookup rows for hot keys are replicated. Rows that are equal in all numeric and string columns,
    including ids, get the same salt. The lookup table's column names must not occur in `df`.
    """
    lookup = storage.checkpointed(lookup)
    lookup_key_col = lookup.columns[0]
    if storage.fits_broadcast(lookup):
        return df.join(broadcast(lookup), key == col(lookup_key_col), how).drop(
            lookup_key_col
        )

    hot_key_col, salt_count_col, salt_col, lookup_salt_col = (
        get_unused_column_name(df, name) for name in ("hot", "salts", "salt", "copy")
    )
    hot_keys = broadcast(_find_hot_keys(df, key).toDF(hot_key_col, salt_count_col))
    salt_count = coalesce(salt_count_col, lit(1))
    salted = df.join(hot_keys, key.eqNullSafe(col(hot_key_col)), "left")
    salted = salted.withColumn(salt_col, pmod(_row_hash(df), salt_count)).drop(
        hot_key_col, salt_count_col
    )
    replicated = lookup.join(hot_keys, col(lookup_key_col) == col(hot_key_col), "left")
    replicated = replicated.withColumn(
        lookup_salt_col, explode(sequence(lit(0), salt_count - 1))
    )
    join_condition = (key == col(lookup_key_col)) & (
        col(salt_col) == col(lookup_salt_col)
    )
    return salted.join(
        replicated.drop(hot_key_col, salt_count_col), join_condition, how
    ).drop(lookup_key_col, salt_col, lookup_salt_col)


def _find_hot_keys(df: DataFrame, key: Column) -> DataFrame:
    """Return keys with more rows than an average shuffle partition, and how many partitions each needs.

    There are always fewer hot keys than partitions, regardless of table size.
    """
    partition_count = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    partitions_needed = ceil(count("*") * partition_count / max(df.count(), 1)).cast(
        "int"
    )
    partitions_per_key = df.groupBy(key.alias("key")).agg(
        partitions_needed.alias("filled")
    )
    return storage.checkpointed(partitions_per_key.where(col("filled") > 1))


def _row_hash(df: DataFrame) -> Column:
    """Hash a row's numeric and string columns so its salt is deterministic across task retries."""
    hash_cols = (
        field.name
        for field in df.schema
        if isinstance(field.dataType, NumericType | StringType)
    )
    return xxhash64(*(col(f"`{name.replace('`', '``')}`") for name in hash_cols))
