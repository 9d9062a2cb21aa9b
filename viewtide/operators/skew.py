"""Salted joins for skewed join keys."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, lit, pmod, sequence

NUM_SALT_BUCKETS = 32


def salted_join(
    df: DataFrame, lookup: DataFrame, join_key: str, spread_by: str
) -> DataFrame:
    """Join to a lookup table with one row per key, salting the key with a hash of `spread_by`.

    Adaptive query execution does not split a skewed key when the join is followed by an aggregation
    on the same key. Salting does, regardless of the session configuration.
    """
    salted_df = df.withColumn("_salt", pmod(F.hash(spread_by), lit(NUM_SALT_BUCKETS)))
    replicated_lookup = lookup.withColumn(
        "_salt", explode(sequence(lit(0), lit(NUM_SALT_BUCKETS - 1)))
    )
    return salted_df.join(replicated_lookup, [join_key, "_salt"]).drop("_salt")
